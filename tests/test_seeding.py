"""Reproducible sampling, seeds and sweep configurations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segmenta.operators import seeding
from segmenta.plans import tables


def test_sample_does_not_depend_on_partitioning(spark, small_tables):
    pts = tables.points(spark, small_tables)
    a = {r["line_id"] for r in seeding.sample_points(pts).collect()}
    b = {r["line_id"] for r in seeding.sample_points(pts.repartition(7)).collect()}
    assert a == b and 0 < len(a) < pts.count()


def test_seeds_from_sample_equal_seeds_from_all_points(spark, small_tables):
    pts = tables.points(spark, small_tables)
    assert seeding.seed_centres(pts, 4) == seeding.seed_centres(pts, 4, fraction=1.0)
    assert len(set(seeding.seed_centres(pts, 6).values())) == 6


def test_seeds_fall_back_and_fail_when_too_few_points(spark):
    # Points made up for the test.
    df = spark.createDataFrame([(1, "a", 1.0, 1.0), (2, "b", 2.0, 1.0), (3, "c", 2.0, 1.0)],
                               "line_id long, business_id string, rating double, popularity double")
    assert sorted(seeding.seed_centres(df, 2).values()) == [(1.0, 1.0), (2.0, 1.0)]
    with pytest.raises(ValueError):
        seeding.seed_centres(df, 3)


def test_generated_runs_are_valid_and_reproducible(spark, small_tables):
    pts = tables.points(spark, small_tables)
    runs = seeding.generate_runs(pts, n=20, seed=3)
    again = seeding.generate_runs(pts, n=20, seed=3)
    assert sorted(map(str, runs.collect())) == sorted(map(str, again.collect()))
    checks = seeding.validate_runs(runs).collect()
    assert len(checks) == 20 and all(r["ok"] for r in checks)
    ks = {r["k"] for r in runs.collect()}
    assert ks <= {3, 4, 5, 6}


def test_union_renumbers_after_the_largest_run(spark, small_tables):
    base = tables.run_specs(spark, small_tables)
    extra = seeding.generate_runs(tables.points(spark, small_tables), n=5)
    both = seeding.union_runs(base, extra)
    top = base.agg(F.max("run_id")).first()[0]
    assert both.count() == base.count() + 5
    assert both.select("run_id").distinct().count() == both.count()
    assert sorted(r["run_id"] for r in both.filter(F.col("run_id") > top).collect()) == list(range(top + 1, top + 6))


def test_validate_runs_flags_bad_configurations(spark):
    rows = [(0, 2, "EU", [(1.0, 1.0), (2.0, 2.0)]), (1, 3, "EU", [(1.0, 1.0), (1.0, 1.0), (2.0, 2.0)]),
            (2, 2, "XX", [(1.0, 1.0), (2.0, 2.0)]), (3, 3, "MH", [(1.0, 1.0)])]
    df = spark.createDataFrame(rows, "run_id int, k int, metric string, "
                                     "seeds array<struct<rating:double,popularity:double>>")
    got = {r["run_id"]: (r["n_seeds"], r["distinct_seeds"], r["metric_ok"], r["ok"])
           for r in seeding.validate_runs(df).collect()}
    assert got == {0: (2, 2, True, True), 1: (3, 2, True, False), 2: (2, 2, False, False), 3: (1, 1, True, False)}
