"""Lines with unusual characters, strict JSON, and empty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmenta.functions.text import format_rating, split_categories
from segmenta.operators.seeding import union_runs
from segmenta.plans import prepare, sweep
from segmenta.sources import listings, sinks
from segmenta.sources.keyed import keyed_businesses
from segmenta.sources.population import read_population_csv
from segmenta.sources.runs import RUN_SCHEMA
from segmenta.streaming import ingest


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id long, value string")


def test_only_one_json_object_a_line_is_a_listing(spark):
    good = ['{"business_id": "a"}', ' {"business_id": "b", "x": {"y": [1]}} ', "{}"]
    bad = ["{'business_id': 'a'}", '{"business_id": "a"} more', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1}]', "", "[1]", "7", "null", '{"a": 1}] {"a": 1}', '{"a": 1}] }', '{"a": 1}, {"business_id": "b"}] }', '{"a": ', None]
    got = listings.read_listings_raw(_lines(spark, good + bad)).orderBy("line_id").collect()
    assert [r.corrupt for r in got] == [False] * len(good) + [True] * len(bad)


def test_names_with_line_breaks_come_back(spark, scratch):
    names = ["a\nb", "c\rd", "e\r\n", "back\\slash", "\\n", "plain", "plain"]
    rows = [(i, "1", "c", "s", 4.0, 3, str(i % 6), n, ["x"]) for i, n in enumerate(names)]
    businesses = spark.createDataFrame(rows, "line_id long, zip string, city string, state string, rating double, review_count int, business_id string, name string, categories array<string>")
    got = sinks.write_keyed_businesses(businesses, f"{scratch}/keyed").select("line_id", "name").collect()
    assert sorted(map(tuple, got)) == list(enumerate(names))
    files = keyed_businesses(listings.read_text_lines(spark, f"{scratch}/keyed", sinks.RECORD_END))
    assert sorted(r.name for r in files.collect()) == sorted(names)


def test_ratings_white_space_and_empty_csv_fields(spark):
    row = spark.range(1).select(format_rating(F.lit(12345678.0)).alias("a"), format_rating(F.lit(3.5)).alias("b"), format_rating(F.lit(0.0001)).alias("c"),
                                split_categories(F.lit("\tBars @ Spas\u000b@@")).alias("d")).first()
    assert tuple(row) == ("12345678.0", "3.5", "0.0001", ["Bars", "Spas"])
    got = read_population_csv(_lines(spark, ['"x",,"7"', '"x","","8"', '"x","9"', '"x","ZCTA5 01234","5,281"', ""])).collect()
    assert [(r.line_id, r.zip, r.population) for r in got] == [(0, "", 7), (1, "", 8), (3, "01234", 5281)]


def test_no_listings_give_no_points(spark, scratch):
    for name in ("listing_lines", "census_lines"):
        _lines(spark, []).write.parquet(f"{scratch}/{name}.parquet")
    assert prepare.prepare_points(spark, scratch).count() == 0


def test_no_points_give_defined_results(spark, scratch, small_tables):
    _lines(spark, []).write.parquet(f"{scratch}/point_lines.parquet")
    spark.read.parquet(f"{small_tables}/run_specs.parquet").limit(3).write.parquet(f"{scratch}/run_specs.parquet")
    fits = sweep.fit_runs(spark, scratch).collect()
    assert [r.sse for r in fits] == [0.0] * 3 and {r.effective_k for r in fits} == {0}
    assert ingest.streaming_point_ingest(spark, scratch).count() == 0


def test_many_runs_are_merged(spark):
    runs = spark.range(12_000).select(F.col("id").cast("int").alias("run_id"), F.lit(1).alias("k"), F.lit("EU").alias("metric"),
                                      F.array(F.struct(F.lit(1.0).alias("rating"), F.lit(2.0).alias("popularity"))).alias("seeds"))
    both = union_runs(runs.select(*RUN_SCHEMA.fieldNames()), runs.where("run_id % 2 = 0"))
    assert both.count() == both.select("run_id").distinct().count() == 18_000
    assert both.agg(F.max("run_id")).first()[0] == 17_999
