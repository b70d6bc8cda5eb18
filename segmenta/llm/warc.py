"""Web archives (WARC 1.1) with an index: write pages as records, then read back any selection of them.

Every record is a gzip member of its own. While a task writes its archives, it notes file, offset, length, address and
digest of each record; that index is a table, so records are chosen with Spark before any archive is opened. Readers sort
the chosen byte ranges, fetch neighbours with one request, and never touch the rest.

Pages with equal content are stored once: the one with the largest page_id is a response, the others are revisits that
refer to it and carry its HTTP header alone. Which pages these are is decided on digests; contents are moved once.

Defined results: null content counts as empty; content below `MIN_SHARED` bytes is always stored; a page without page_id
is always a response; so are all rows with the largest page_id of equal content, if it is repeated. White space and
control characters in an address are percent-encoded, and a null address stays null. Other columns are not stored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.storage import place
from segmenta.session import new_output_dir

#: Content from this many bytes on is stored once.
MIN_SHARED = 1000
#: An archive file is closed after this many bytes.
FILE_BYTES = 1 << 30
#: Ranges that lie no further apart than this are read at once, up to so many bytes in all.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 24
#: Index rows of this stretch of a file are read by one task.
STRETCH_BYTES = 1 << 26

INDEX = "page_id bigint, url string, record_type string, digest string, file string, offset bigint, length bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"

_ID = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID.format(uuid.uuid4() if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Refers-To": None if refers_to is None else _ID.format(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, date: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = place(folder)
        out, name, offset = None, None, 0
        try:
            for batch in batches:
                index = []
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or offset >= file_bytes:
                        if out:
                            out.close()
                        # a task that runs twice writes other files, and the index names those of the run that counts
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    url = None if url is None else re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: quote(m[0]), url)
                    digest = hashlib.sha1(payload).hexdigest()
                    data = gzip.compress(_record(page_id, url, payload, digest, refers_to, date), 4, mtime=0)
                    out.write(data)
                    index.append((page_id, url, "response" if refers_to is None else "revisit", digest, name, offset, len(data)))
                    offset += len(data)
                yield _batch(index, INDEX)
        finally:
            if out:
                out.close()

    return write


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=names)


def _revisits(pages: DataFrame) -> DataFrame:
    """page_id and content digest of the pages that repeat another one's content, and which page they refer to."""
    slim = pages.where(F.length("payload") >= MIN_SHARED).select("page_id", "content")
    latest = (slim.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
              .where("least < refers_to").drop("least").checkpoint())
    return slim.join(latest, "content").where("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write page_id, url and html of all rows as archives into the folder; returns their index, which lies beside them.

    `date` is the time of capture that all records carry.
    """
    spark = pages.sparkSession
    folder = (folder or new_output_dir(spark, "archives")).rstrip("/")
    store, path = place(folder)
    store.create_dir(f"{path}/records", recursive=True)
    pages = (pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
             .withColumn("content", F.sha2("payload", 256)))
    written = (pages.join(_revisits(pages), ["page_id", "content"], "left").select("page_id", "url", "payload", "refers_to")
               .mapInArrow(_writer(f"{folder}/records", date, file_bytes), INDEX))
    written.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index").withColumn("file", F.concat(F.lit(f"{folder}/records/"), "file"))


def _parse(data: bytes, with_payload: bool) -> tuple:
    """The columns of RECORD from one gzip member."""
    data = gzip.decompress(data)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page_id, refers_to = (re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return (page_id and int(page_id[1]), fields.get("WARC-Target-URI"), kind, refers_to and int(refers_to[1]), size, digest,
            payload if with_payload and kind == "response" else None)


def ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Byte ranges to fetch at once, from (file, offset, length) in ascending order: file, start, end and the records within."""
    file, start, end, held = None, 0, 0, []
    for f, offset, length in places:
        if held and (f != file or offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
            yield file, start, end, held
            held = []
        if not held:
            file, start = f, offset
        held.append((offset, length))
        end = offset + length
    if held:
        yield file, start, end, held


def _reader(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, source = None, None
        for batch in batches:
            for file, start, end, held in ranges(list(zip(*(c.to_pylist() for c in batch.columns)))):
                if file != current:
                    store, path = place(file)
                    current, source = file, store.open_input_file(path)
                source.seek(start)
                data = source.read(end - start)
                yield _batch([_parse(data[a - start : a - start + n], with_payload) for a, n in held], RECORD)

    return read


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the index rows name. A revisit has the size and digest of the content it refers to, but no payload."""
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    return (index.repartition("file", stretch).select("file", "offset", "length").sortWithinPartitions("file", "offset")
            .mapInArrow(_reader(with_payload), RECORD))
