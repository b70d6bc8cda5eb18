"""Cluster profiles and text reports."""

from __future__ import annotations

from segmenta.operators import prepare, profile, report
from segmenta.operators.assign import assign_nearest
from segmenta.sources import listings, population
from tests.fixtures import CENSUS, LISTINGS, lines_frame


def _assigned(spark):
    businesses = listings.project_businesses(listings.read_listings_raw(lines_frame(spark, LISTINGS)))
    pts = prepare.prepare_points(businesses, population.read_population_tokens(lines_frame(spark, CENSUS)))
    return assign_nearest(pts, {0: (1.5, 1.5), 1: (4.5, 9.0)})


def test_profile_of_two_clusters(spark):
    prof = profile.profile(_assigned(spark), ["cluster_id"], categories_top=None)
    got = {}
    for r in prof.collect():
        got.setdefault((r["cluster_id"], r["dimension"]), []).append((r["rank"], r["value"], r["n"]))
    ranked = {k: [(v, n) for _, v, n in sorted(items)] for k, items in got.items()}
    assert ranked[(0, "category")] == [("Shipping", 2), ("Post Offices", 1)]
    assert ranked[(1, "category")] == [("Restaurants", 3), ("Nightlife", 2), ("Bars", 1), ("Hotels", 1),
                                       ("Spas", 1), ("Travel", 1)]
    assert ranked[(0, "city")] == [("Alton", 2), ("Birch", 1)]
    assert ranked[(1, "state")] == [("MA", 2), ("GA", 1)]


def test_top_five_cuts_and_summary(spark):
    assigned = _assigned(spark)
    top = profile.top_categories(assigned, ["cluster_id"], 5).filter("cluster_id = 1")
    assert sorted(r["value"] for r in top.collect()) == ["Bars", "Hotels", "Nightlife", "Restaurants", "Spas"]
    summary = {r["cluster_id"]: r for r in profile.cluster_summary(assigned, ["cluster_id"]).collect()}
    assert summary[0]["size"] == 3 and summary[0]["avg_reviews"] == 15.0
    assert abs(summary[1]["avg_reviews"] - 110.333333) < 1e-6


def test_top_values_of_all_dimensions_take_one_scan(spark):
    assigned = _assigned(spark)
    top = profile.profile(assigned, ["cluster_id"], categories_top=3, cities_top=2, states_top=1)
    assert top._jdf.queryExecution().executedPlan().toString().count("posexplode") == 1
    limits = {profile.CATEGORY: 3, profile.CITY: 2, profile.STATE: 1}
    whole = profile.profile(assigned, ["cluster_id"], cities_top=2, states_top=1).collect()
    assert sorted(top.collect()) == sorted(r for r in whole if r["rank"] <= limits[r["dimension"]])


def test_raw_category_counts_keep_empty_items(spark):
    # Rows made up for the test.
    df = spark.createDataFrame([(0, ["Bars", " Bars", ""]), (0, [""])], "cluster_id int, cats array<string>")
    got = {r["value"]: r["n"] for r in profile.category_counts(df, ["cluster_id"], column="cats").collect()}
    assert got == {"Bars": 1, " Bars": 1, "": 2}


def test_single_fit_report_block(spark):
    assigned = _assigned(spark)
    clusters = spark.createDataFrame([(0, 1.5, 1.5, 3), (1, 4.5, 9.0, 3)],
                                     "cluster_id int, rating double, popularity double, size long")
    prof = profile.profile(assigned, ["cluster_id"], categories_top=None)
    text = {r["cluster_id"]: r["text"] for r in report.cluster_report(clusters, prof).collect()}
    assert text[0] == ("Centroid: 0\t1.500000\t1.500000\nCluster Size: 3\n\nBusiness Types:\nShipping: 2\n"
                       "Post Offices: 1\n\nTop Cities:\nAlton: 2\nBirch: 1\n\nTop States:\nNY: 3")


def test_sweep_report_block(spark):
    assigned = _assigned(spark).withColumnRenamed("cluster_id", "c").selectExpr("*", "2 AS k", "c AS cluster_id")
    clusters = spark.createDataFrame([(2, 1, 0, 1.5, 1.5, 3, 1.5, 15.0), (2, 1, 1, 4.5, 9.0, 3, 4.5, 110.3)],
                                     "k int, run_id int, cluster_id int, rating double, popularity double, "
                                     "size long, avg_rating double, avg_reviews double")
    prof = profile.profile(assigned, ["k", "cluster_id"], categories_top=5)
    text = report.sweep_report(clusters, prof).first()["text"]
    assert text.startswith("k=2: run 1, 2 clusters\n\nCentroid: 0\t1.500000\t1.500000\nCluster Size: 3\n"
                           "Mean rating 1.50, mean reviews 15.0\n\nBusiness Types:\nShipping: 2\n")
    assert "\nNY: 3\n\nCentroid: 1\t" in text
