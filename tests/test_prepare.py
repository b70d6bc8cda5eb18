"""Joining businesses to populations, deduplication and ordering."""

from __future__ import annotations

import pytest

from segmenta.operators import prepare
from segmenta.operators.ordering import with_global_position
from segmenta.sources import listings, population
from tests.fixtures import CENSUS, LISTINGS, lines_frame


@pytest.fixture
def businesses(spark):
    return listings.project_businesses(listings.read_listings_raw(lines_frame(spark, LISTINGS)))


@pytest.fixture
def areas(spark):
    return population.read_population_tokens(lines_frame(spark, CENSUS))


def test_join_keeps_matched_businesses_with_largest_population(businesses, areas):
    rows = {r["business_id"]: r for r in prepare.prepare_points(businesses, areas).collect()}
    assert sorted(rows) == ["b1", "b2", "b3", "b4", "b5", "b6"]
    expected = {"b1": 1.0, "b2": 1.0, "b3": 2.5, "b4": 8.0, "b5": 8.0, "b6": 11.0}
    assert {k: r["popularity"] for k, r in rows.items()} == expected
    assert rows["b1"]["population"] == 10


def test_integer_division_popularity(businesses, areas):
    joined = prepare.with_popularity(prepare.join_population(businesses, areas), integer_division=True)
    got = {r["business_id"]: r["popularity"] for r in joined.collect()}
    assert got == {"b1": 1.0, "b2": 1.0, "b3": 2.0, "b4": 8.0, "b5": 8.0, "b6": 11.0}


def test_join_never_multiplies_and_shuffled_join_agrees(spark, businesses, areas):
    broadcast = prepare.join_population(businesses, areas)
    rows = sorted(map(tuple, broadcast.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(tuple, prepare.join_population(businesses, areas).collect())) == rows
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert broadcast.groupBy("line_id").count().filter("count > 1").count() == 0


def test_unmatched_by_state(businesses, areas):
    got = {r["state"]: r["n"] for r in prepare.unmatched_by_state(businesses, areas).collect()}
    assert got == {"AB": 1, "": 1}


def test_area_population_flags_conflicts(areas):
    got = {r["zip"]: (r["population"], r["lines"], r["conflicting"]) for r in prepare.area_population(areas).collect()}
    assert got["10001"] == (10, 2, True)
    assert got["02134"] == (20, 1, False)


def test_dedupe_keeps_latest_largest_count(spark):
    # Business rows made up for the test: a re-captured listing and an exact repeat.
    rows = [(1, "z", "c", "s", 3.0, 5, "a", "n", []), (2, "z", "c", "s", 3.0, 9, "a", "n", []),
            (3, "z", "c", "s", 3.0, 9, "a", "n", []), (4, "z", "c", "s", 4.0, 1, "", "n", [])]
    df = spark.createDataFrame(rows, "line_id long, zip string, city string, state string, rating double, "
                                     "review_count int, business_id string, name string, categories array<string>")
    got = {r["business_id"]: r["line_id"] for r in prepare.dedupe_businesses(df).collect()}
    assert got == {"a": 3, "": 4}


def test_global_position_matches_byte_order(spark):
    # Strings made up for the test; byte order puts upper case and digits before lower case.
    values = ["b", "a", "B", "é", "a", "10", "1", "~", " x"]
    df = spark.createDataFrame([(v,) for v in values], "line string").repartition(3)
    got = [r["line"] for r in with_global_position(df, "line").orderBy("position").collect()]
    assert got == sorted(values, key=lambda s: s.encode("utf-8"))
    positions = sorted(r["position"] for r in with_global_position(df, "line").collect())
    assert positions == list(range(1, len(values) + 1))
