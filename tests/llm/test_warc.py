"""Web archives: round trips, revisits and selected reads on small pages made for the tests."""

from __future__ import annotations

import gzip
import hashlib

from segmenta.llm import warc
from segmenta.llm.storage import place

SCHEMA = "page_id long, url string, html string, payload int, content string"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


def test_round_trip_with_revisits(spark):
    long, other = "é<p>" * 400, "b" * 1000
    rows = [(1, "http://a/1", long), (2, "http://a/2\r\nX: y", long), (7, None, long), (3, "", other), (4, "u", other[:-1]), (5, "u", other[:-1]),
            (6, "u", None), (8, "u", ""), (9, "u", "\r\n\r\n"), (None, "u", long), (10, "u", "x" * 3_000_000), (11, "u", "c" * 2000), (11, "u", "c" * 2000)]
    index = warc.write_archives(_pages(spark, rows), file_bytes=2000)
    got = sorted((r.asDict() for r in warc.read_records(index).collect()), key=str)
    want = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        same = [p for p, _, h in rows if h == html and p is not None and len(payload) >= 1000]
        refers_to = max(same) if same and page_id is not None and page_id < max(same) else None
        want.append({"page_id": page_id, "url": "http://a/2%0D%0AX:%20y" if page_id == 2 else url, "record_type": "revisit" if refers_to else "response",
                     "refers_to": refers_to, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
                     "payload": None if refers_to else bytearray(payload)})
    assert got == sorted(want, key=str)


def test_selected_records_and_whole_files(spark):
    rows = [(i, f"http://a/{i}", f"page {i} " * 50) for i in range(300)]
    index = warc.write_archives(_pages(spark, rows).coalesce(1))
    some = warc.read_records(index.where("url like '%7'")).collect()
    assert {r.page_id: r.payload.decode() for r in some} == {i: h for i, _, h in rows if i % 10 == 7}
    (file,) = [r.file for r in index.select("file").distinct().collect()]
    store, path = place(file)
    whole = gzip.decompress(store.open_input_file(path).read())  # members one after the other are one gzip file
    assert whole.count(b"WARC/1.1\r\n") == 300 and index.agg({"length": "sum"}).first()[0] == store.get_file_info(path).size


def test_neighbouring_ranges_are_read_at_once():
    far = warc.GAP_BYTES + 20
    assert list(warc.ranges([("a", 0, 10), ("a", 10, 5), ("a", far, 5), ("b", far, 5)])) == [
        ("a", 0, 15, [(0, 10), (10, 5)]), ("a", far, far + 5, [(far, 5)]), ("b", far, far + 5, [(far, 5)])]
    assert len(list(warc.ranges([("a", i * warc.READ_BYTES, warc.READ_BYTES) for i in range(3)]))) == 3


def test_no_pages(spark):
    assert warc.read_records(warc.write_archives(_pages(spark, []))).count() == 0
