"""Clustering from a folder of text files."""

from __future__ import annotations

from pathlib import Path

from segmenta.plans import single_fit


def test_same_clusters_however_lines_are_spread(spark, small_tables, scratch):
    lines = spark.read.parquet(f"{small_tables}/point_lines.parquet")
    want = single_fit.kmeans_single_fit(spark, small_tables).orderBy("cluster_id").collect()
    values = [r.value for r in lines.orderBy("line_id").collect()]
    for name, parts, end in (("one", 1, "\n"), ("many", 3, "\r\n")):
        folder = Path(scratch, name)
        folder.mkdir()
        (folder / "empty.txt").write_text("")
        for i in range(parts):
            (folder / f"{i}.txt").write_bytes("".join(v + end for v in values[i::parts]).encode())
        got = single_fit.cluster_text_folder(spark, str(folder), output_dir=f"{scratch}/{name}-out")
        assert got.orderBy("cluster_id").collect() == want
        assert spark.read.parquet(f"{scratch}/{name}-out/report").count() == len(want)
