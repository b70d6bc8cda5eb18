"""Readers of listing JSON, census lines, keyed lines and point lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmenta.sources import keyed, listings, points, population
from tests.fixtures import CENSUS, LISTINGS, POINT_LINES, lines_frame


def test_listings_give_eight_businesses_and_two_rejects(spark):
    lines = lines_frame(spark, LISTINGS)
    raw = listings.read_listings_raw(lines)
    assert raw.filter("corrupt").count() == 1
    businesses = {r["business_id"]: r for r in listings.project_businesses(raw).collect()}
    assert sorted(businesses) == [f"b{i}" for i in range(1, 9)]
    assert businesses["b6"]["rating"] == 4.5
    assert businesses["b2"]["rating"] == 2.0
    assert businesses["b3"]["categories"] == []
    assert businesses["b1"]["categories"] == ["Post Offices", "Shipping"]
    assert businesses["b8"]["zip"] == "" and businesses["b8"]["name"] == ""
    reasons = {r["line_id"]: r["reason"] for r in listings.quarantine_listings(lines).collect()}
    assert reasons == {9: "bad_stars", 10: "not_json"}


def test_raw_listing_fields_keep_literals(spark):
    raw = {r["business_id"]: r for r in listings.read_listings_raw(lines_frame(spark, LISTINGS)).collect()
           if r["business_id"]}
    assert raw["b6"]["stars"] == "4.5"
    assert raw["b2"]["stars"] == "2"
    assert raw["b3"]["categories"] is None
    assert raw["b8"]["city"] is None


def test_listing_categories_split_only_on_comma_space(spark):
    # Category strings made up for the test.
    df = spark.createDataFrame([("A,B, C , , D, D",), (None,), ("",)], "c string")
    rows = df.select(listings.listing_categories("c").alias("clean"),
                     listings.listing_categories("c", clean=False).alias("raw")).collect()
    assert rows[0]["clean"] == ["A,B", "C", "D", "D"]
    assert rows[0]["raw"] == ["A,B", "C ", "", "D", "D"]
    assert rows[1]["clean"] == [] and rows[1]["raw"] == []
    assert rows[2]["clean"] == [] and rows[2]["raw"] == [""]


def test_review_count_truncates_toward_zero(spark):
    # Listings made up for the test.
    lines = lines_frame(spark, ['{"business_id":"a","stars":3,"review_count":"12.9"}',
                                '{"business_id":"b","stars":"NaN","review_count":1}',
                                '{"business_id":"c","stars":2.5,"review_count":"many"}',
                                '{"business_id":"d","stars":null,"review_count":1}'])
    typed = {r["business_id"]: r for r in listings.classify_listings(listings.read_listings_raw(lines)).collect()}
    assert typed["a"]["review_count"] == 12 and typed["a"]["reason"] is None
    assert typed["b"]["reason"] == "bad_stars"
    assert typed["c"]["reason"] == "bad_review_count"
    assert typed["d"]["reason"] == "bad_stars"


def test_population_layouts(spark):
    lines = lines_frame(spark, CENSUS)
    tokens = {(r["zip"], r["population"]) for r in population.read_population_tokens(lines).collect()}
    assert tokens == {("10001", 10), ("10001", 8), ("02134", 20), ("30301", 0), ("60601", 1)}
    csv = {(r["zip"], r["population"]) for r in population.read_population_csv(lines).collect()}
    assert ("60601", 1234) in csv and len(csv) == 5


def test_point_lines(spark):
    lines = lines_frame(spark, POINT_LINES)
    assert points.count_points(lines).first()["n"] == 4
    valid = {r["business_id"]: r for r in points.read_points(lines).collect()}
    assert sorted(valid) == ["b1", "b3"]
    assert valid["b3"]["categories"] == []
    assert valid["b1"]["popularity"] == 1.0
    malformed = {r["reason"]: r["n"] for r in points.count_malformed(lines).collect()}
    assert malformed == {"short": 2, "bad_number": 1}
    assert points.filter_valid_lines(lines).count() == 3


def test_rejects_are_counted_in_the_same_scan(spark):
    from pyspark.sql import Observation

    lines = lines_frame(spark, POINT_LINES)
    rejects = Observation()
    kept = points.read_points(lines, columns=["line_id", "rating"], rejects=rejects).cache()
    try:
        assert kept.count() == 2
        observed = {r["reason"]: r["n"] for r in points.rejected_counts(spark, rejects).collect()}
        assert observed == {r["reason"]: r["n"] for r in points.count_malformed(lines).collect()}
    finally:
        kept.unpersist()


def test_trailing_delimiters_do_not_count_as_fields(spark):
    # Point lines made up for the test.
    lines = lines_frame(spark, ["a-delimiter-b-delimiter-c-delimiter-d-delimiter-e-delimiter-"
                                "-delimiter--delimiter-"])
    assert points.count_points(lines).first()["n"] == 0


def test_keyed_lines(spark):
    # Keyed lines made up for the test, including a zip with two populations and a broken count.
    lines = lines_frame(spark, [
        "10001-joindelimiter-10",
        "10001-joindelimiter-12",
        "10001-joindelimiter-Alton-delimiter-NY-delimiter-1.0-delimiter-10-delimiter-b1-delimiter-Post Stop"
        "-delimiter-Post Offices@ Shipping@@",
        "10001-joindelimiter-Alton-delimiter-NY-delimiter-1.0-delimiter-lots-delimiter-b2",
        "10001-joindelimiter-Birch-delimiter-NY-delimiter-2.0-delimiter-3",
        "no key here",
    ])
    areas = sorted((r["zip"], r["population"]) for r in keyed.keyed_areas(lines).collect())
    assert areas == [("10001", 10), ("10001", 12)]
    businesses = {r["line_id"]: r for r in keyed.keyed_businesses(lines).collect()}
    assert sorted(businesses) == [3, 5]
    assert businesses[3]["categories"] == ["Post Offices", "Shipping"]
    assert businesses[5]["business_id"] == "" and businesses[5]["categories"] == []


def test_keyed_business_lines_round_trip(spark, scratch):
    from segmenta.sources import sinks

    businesses = listings.project_businesses(listings.read_listings_raw(lines_frame(spark, LISTINGS)))
    back = sinks.write_keyed_businesses(businesses, f"{scratch}/keyed")
    cols = listings.BUSINESS_COLUMNS
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, businesses.select(*cols).collect()))
    written = spark.read.text(f"{scratch}/keyed").filter(F.col("value").startswith("02134")).collect()
    assert any(r["value"].endswith("-delimiter-b4-delimiter-Salt, Smoke-delimiter-Restaurants@Nightlife")
               for r in written)
