"""Jobs that must survive being stopped: the resumable sweep and the streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segmenta.plans import sweep, tables
from segmenta.sources.listings import quarantine_listings
from segmenta.sources.points import read_points
from segmenta.streaming import current, ingest, online
from segmenta.streaming.source import line_stream


class Stop(Exception):
    """Stands in for a job being killed part way."""


def test_resumed_sweep_equals_uninterrupted_sweep(spark, small_tables, scratch):
    pts = tables.points(spark, small_tables)
    runs = next(tables.runs(spark, small_tables))[:8]
    straight = sorted(map(tuple, sweep.resumable_sweep(pts, [runs], f"{scratch}/a").collect()))
    iterations = sorted(f.iterations for f in sweep.fit_all(pts, runs))
    assert iterations[0] < iterations[-1]

    def stop_after(limit):
        def hook(passes):
            if passes >= limit:
                raise Stop()
        return hook

    state = f"{scratch}/b"
    for limit in (iterations[0], 1):
        with pytest.raises(Stop):
            sweep.resumable_sweep(pts, [runs], state, on_pass=stop_after(limit))
    recorded = spark.read.parquet(f"{state}/finished").select("run_id").distinct().count()
    assert 0 < recorded < len(runs)
    resumed = sorted(map(tuple, sweep.resumable_sweep(pts, [runs], state).collect()))
    assert resumed == straight
    assert sorted(map(tuple, sweep.resumable_sweep(pts, [runs], state).collect())) == straight


def _landing(spark, small_tables, folder, parts):
    lines = tables.lines(spark, small_tables, "point_lines")
    bounds = lines.agg(F.min("line_id"), F.max("line_id")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        (lines.filter((F.col("line_id") >= lo) & (F.col("line_id") < lo + step))
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}"))


def test_point_stream_counts_each_line_once_across_restarts(spark, small_tables, scratch):
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    _landing(spark, small_tables, f"{scratch}/staged", 3)
    # First delivery: two files; a restart with nothing new; then the last file arrives.
    for i in range(2):
        spark.read.parquet(f"{scratch}/staged/part={i}").write.mode("append").parquet(landing)
    ingest.ingest_point_stream(line_stream(spark, landing), out)
    ingest.ingest_point_stream(line_stream(spark, landing), out)
    spark.read.parquet(f"{scratch}/staged/part=2").write.mode("append").parquet(landing)
    ingest.ingest_point_stream(line_stream(spark, landing), out)
    got = ingest.ingested_points(spark, out)
    want = read_points(tables.lines(spark, small_tables, "point_lines"))
    assert got.count() == want.count()
    assert got.select("line_id").distinct().count() == got.count()
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    bad = {r["reason"]: r["n"] for r in ingest.malformed_totals(spark, out).collect()}
    from segmenta.sources.points import count_malformed
    assert bad == {r["reason"]: r["n"] for r in count_malformed(tables.lines(spark, small_tables, "point_lines"))
                   .collect()}


def test_running_counts_and_online_centres(spark, small_tables, scratch):
    landing = f"{scratch}/landing"
    _landing(spark, small_tables, landing, 3)
    run = tables.first_run(spark, small_tables)
    online.running_cluster_counts(line_stream(spark, landing + "/*"), run.centres, f"{scratch}/counts")
    online.running_cluster_counts(line_stream(spark, landing + "/*"), run.centres, f"{scratch}/counts")
    got = {r["cluster_id"]: r["n"] for r in online.current_counts(spark, f"{scratch}/counts").collect()}
    want = {r["cluster_id"]: r["n"] for r in sweep.assign_nearest_seed(spark, small_tables)
            .groupBy("cluster_id").count().withColumnRenamed("count", "n").collect()}
    assert got == want
    online.online_kmeans(line_stream(spark, landing + "/*"), run.centres, f"{scratch}/online")
    centres = online.current_centres(spark, f"{scratch}/online").collect()
    assert sum(r["weight"] for r in centres) == sum(want.values())


def test_small_files_that_have_arrived_are_taken_together(spark, small_tables, scratch):
    _landing(spark, small_tables, f"{scratch}/landing", 4)
    for size, batches in ({}, 1), ({"bytes_per_batch": 1}, 4):
        out = f"{scratch}/{batches}"
        ingest.ingest_point_stream(line_stream(spark, f"{scratch}/landing/*", **size), out)
        points = ingest.ingested_points(spark, out)
        assert points.count() == tables.points(spark, small_tables).count()
        assert spark.read.parquet(f"{out}/points").select("batch_id").distinct().count() == batches


def test_listings_in_small_files_are_taken_together(spark, small_tables, scratch):
    tables.lines(spark, small_tables, "listing_lines").repartition(4).write.parquet(f"{scratch}/listings")
    current.follow_listings(line_stream(spark, f"{scratch}/listings"), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/records").select("batch_id").distinct().count() == 1


def test_arriving_listings_are_read_once_for_records_and_bad_lines(spark, small_tables, scratch, monkeypatch):
    lines = tables.lines(spark, small_tables, "listing_lines")
    lines.write.parquet(f"{scratch}/listings")
    read = []

    def drain(writer):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        read.extend(p.numInputRows for p in query.recentProgress)

    monkeypatch.setattr(current, "run_until_drained", drain)
    current.follow_listings(line_stream(spark, f"{scratch}/listings"), f"{scratch}/out")
    assert sum(read) == lines.count()
    bad = spark.read.parquet(f"{scratch}/out/quarantine").select("line_id", "reason", "value")
    assert sorted(bad.collect()) == sorted(quarantine_listings(lines).collect())


def test_single_fit_writes_reject_counts_of_the_same_scan(spark, small_tables, scratch):
    from segmenta.plans import single_fit
    from segmenta.sources.points import count_malformed

    single_fit.kmeans_single_fit(spark, small_tables, output_dir=scratch)
    written = {r["reason"]: r["n"] for r in spark.read.parquet(f"{scratch}/malformed").collect()}
    expected = {r["reason"]: r["n"] for r in count_malformed(tables.lines(spark, small_tables, "point_lines")).collect()}
    assert written == expected and written


def test_a_replaced_table_starts_anew_and_an_added_file_does_not(spark, small_tables, scratch):
    lines = tables.lines(spark, small_tables, "point_lines").orderBy("line_id")
    table = f"{scratch}/point_lines.parquet"

    def ingested():
        return sorted(r["line_id"] for r in ingest.streaming_point_ingest(spark, scratch).collect())

    def valid(n):
        return sorted(r["line_id"] for r in read_points(lines.limit(n)).collect())

    lines.limit(300).write.parquet(table)
    assert ingested() == ingested() == valid(300)
    lines.limit(350).exceptAll(lines.limit(300)).write.mode("append").parquet(table)
    assert ingested() == valid(350)
    lines.limit(100).write.mode("overwrite").parquet(table)
    assert ingested() == valid(100)
