"""Plan shape: no Python evaluation, no shuffle in assignment, a broadcast by size in the area join."""

from __future__ import annotations

from segmenta.operators import prepare
from segmenta.operators.assign import assign_runs
from segmenta.plans import sweep, tables
from segmenta.session import read_table
from segmenta.sources.points import read_points


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_needs_no_exchange_and_no_python(spark, small_tables):
    points = read_points(read_table(spark, small_tables, "point_lines"))
    assigned = assign_runs(points, next(tables.runs(spark, small_tables)), keep=["line_id"])
    plan = _plan(assigned)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_profiles_aggregate_partially_without_python(spark, small_tables):
    plan = _plan(sweep.top_categories(spark, small_tables))
    assert plan.count("HashAggregate") >= 2
    assert "Python" not in plan


def test_area_join_is_broadcast_when_small_and_shuffled_when_not(spark, small_tables):
    # no job runs while the join is planned
    businesses = tables.businesses(spark, small_tables)
    areas = tables.census_areas(spark, small_tables)
    assert "BroadcastHashJoin" in _plan(prepare.join_population(businesses, areas))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = _plan(prepare.join_population(businesses, areas))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in shuffled


def test_each_line_is_parsed_once(spark, small_tables):
    assert _plan(tables.businesses(spark, small_tables)).count("from_json") == 1
    assert _plan(tables.points(spark, small_tables)).count("split(regexp_replace") == 1


def test_scans_prune_columns(spark, small_tables):
    plan = _plan(tables.points(spark, small_tables).select("rating"))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan or "ReadSchema: struct<value:string>" in plan


def test_each_distance_is_computed_once_per_row(spark, small_tables):
    runs = next(tables.runs(spark, small_tables))
    assigned = assign_runs(tables.points(spark, small_tables), runs, keep=["line_id"])
    plan = _plan(assigned)
    width = max(max(r.centres) + 1 for r in runs)
    # One projected square root per centre slot; the arg-min compares the projected columns.
    assert plan.count("SQRT(") == width
    assert "least(_dist0" in plan


def test_assignment_pass_is_one_codegen_stage(spark, small_tables):
    from segmenta.operators import lloyd

    points = tables.points(spark, small_tables).cache()
    try:
        stats = lloyd.cluster_stats(assign_runs(points, next(tables.runs(spark, small_tables)),
                                                keep=["rating", "popularity"]), ["run_id", "cluster_id"])
        stats.collect()
        lines = [line.split("+- ")[-1].strip() for line in _plan(stats).splitlines()]
        start = next(i for i, line in enumerate(lines) if "partial_count" in line)
        end = next(i for i, line in enumerate(lines) if i > start and ("QueryStage" in line or "InMemory" in line))
        operators = lines[start:end]
        assert [op.split(" ")[0] for op in operators] == ["*(1)"] * len(operators)
        assert any(op.startswith("*(1) Generate") for op in operators)
    finally:
        points.unpersist()


def test_fit_over_persisted_points_scans_them_in_place(spark, small_tables):
    from segmenta.operators import lloyd

    points = tables.points(spark, small_tables).cache()
    try:
        plan = _plan(lloyd.prepare_features(points))
        above_cache = plan[:plan.index("InMemoryTableScan")]
        assert "Exchange" not in above_cache
    finally:
        points.unpersist()


def test_parsing_and_profiles_use_no_per_item_lambdas(spark, small_tables):
    # Higher-order functions are evaluated outside generated code, row by row.
    assert "lambdafunction" not in _plan(tables.points(spark, small_tables))
    assert "lambdafunction" not in _plan(tables.businesses(spark, small_tables))
    assert "lambdafunction" not in _plan(sweep.top_categories(spark, small_tables))


def test_feature_reads_type_only_the_fields_they_need(spark, small_tables):
    plan = _plan(tables.points(spark, small_tables, tables.FIT_COLUMNS))
    assert " AS name#" not in plan and " AS categories#" not in plan
    full = _plan(tables.points(spark, small_tables))
    assert " AS name#" in full and " AS categories#" in full


def test_chosen_columns_keep_the_same_rows(spark, small_tables):
    some = tables.points(spark, small_tables, ["line_id", "popularity"])
    assert some.columns == ["line_id", "popularity"]
    full = tables.points(spark, small_tables).select("line_id", "popularity")
    assert sorted(some.collect()) == sorted(full.collect())
