"""Cluster profiles: sizes and means, value counts, and ranked top values.

Counts are ``groupBy(keys, value).count()``, which aggregates partially on
the map side, so a hot cluster costs one row per distinct value per task,
not one row per point. Rankings use ``row_number`` over ``(keys)``; with a
top-n filter Spark applies the limit per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.text import distinct_lowered

CATEGORY = "category"
CITY = "city"
STATE = "state"


def cluster_summary(assigned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per cluster: ``size``, mean rating and mean raw review count."""
    return assigned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("rating").alias("avg_rating"),
        F.avg("review_count").alias("avg_reviews"),
    )


def value_counts(assigned: DataFrame, keys: Sequence[str], column: str, explode: bool = False) -> DataFrame:
    """``(keys, value, n)``: rows per cluster and value; ``explode`` counts each list item."""
    value = F.explode(column) if explode else F.col(column)
    return (assigned.select(*keys, value.alias("value"))
            .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")))


def category_counts(assigned: DataFrame, keys: Sequence[str], column: str = "categories") -> DataFrame:
    """Category occurrences per cluster; a category listed twice by one business counts twice."""
    return value_counts(assigned, keys, column, explode=True)


def city_counts(assigned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Businesses per cluster and city text as given."""
    return value_counts(assigned, keys, "city")


def state_counts(assigned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Businesses per cluster and state text as given."""
    return value_counts(assigned, keys, "state")


def rank_values(counts: DataFrame, keys: Sequence[str], top: int | None = None) -> DataFrame:
    """Add ``rank`` from 1 per cluster by descending ``n``, ties by value in code-point order.

    ``top`` keeps ranks 1..top; ``None`` keeps all.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked


def rank_categories(assigned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All categories of each cluster, ranked."""
    return rank_values(category_counts(assigned, keys), keys)


def top_categories(assigned: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The n most frequent categories of each cluster."""
    return rank_values(category_counts(assigned, keys), keys, n)


def top_cities(assigned: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The n cities with most businesses in each cluster."""
    return rank_values(city_counts(assigned, keys), keys, n)


def top_states(assigned: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The n states with most businesses in each cluster."""
    return rank_values(state_counts(assigned, keys), keys, n)


def category_lift(assigned: DataFrame, sizes: Mapping[int, int]) -> DataFrame:
    """Per cluster and category, in lower case: its points, their share in the cluster and overall, and the ratio.

    ``sizes`` gives every cluster's number of points. A point counts once for a category it lists twice.
    """
    counts = (assigned.select("cluster_id", F.explode(distinct_lowered("categories")).alias("category"))
              .groupBy("cluster_id", "category").agg(F.count(F.lit(1)).alias("n")))
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("cluster_id")]
    overall = F.sum("n").over(Window.partitionBy("category")) / F.lit(sum(sizes.values()))
    return (counts.select("cluster_id", "category", "n", (F.col("n") / size).alias("share"), overall.alias("overall_share"))
            .withColumn("lift", F.col("share") / F.col("overall_share")))


def profile(assigned: DataFrame, keys: Sequence[str], categories_top: int | None = None,
            cities_top: int = 5, states_top: int = 5) -> DataFrame:
    """``(keys, dimension, value, n, rank)`` for categories, cities and states in one table.

    The assigned table is scanned once: each point emits its categories,
    city and state as one array before one partial aggregate; an item's
    position tells its dimension (categories first, then city, then state),
    so no per-item lambda leaves whole-stage code generation.
    """
    categories = F.coalesce(F.col("categories"), F.array().cast("array<string>"))
    items = assigned.select(*keys, F.size(categories).alias("_n"),
                            F.posexplode(F.concat(categories, F.array(F.col("city"), F.col("state"))))
                            .alias("_pos", "value"))
    dimension = (F.when(F.col("_pos") < F.col("_n"), F.lit(CATEGORY))
                 .when(F.col("_pos") == F.col("_n"), F.lit(CITY))
                 .otherwise(F.lit(STATE)))
    counts = (items.groupBy(*keys, dimension.alias("dimension"), "value")
              .agg(F.count(F.lit(1)).alias("n")))
    by_dimension = [*keys, "dimension"]
    if categories_top is not None:
        # one ranking, as two would each read and assign all points
        top = F.when(F.col("dimension") == CATEGORY, categories_top).when(F.col("dimension") == CITY, cities_top).otherwise(states_top)
        ranked = rank_values(counts, by_dimension, max(categories_top, cities_top, states_top))
        return ranked.where(F.col("rank") <= top).select(*keys, "dimension", "value", "n", "rank")
    types = rank_values(counts.where(F.col("dimension") == CATEGORY), by_dimension, categories_top)
    # a literal limit, so that Spark keeps only the first places before it sorts a cluster's cities in one task
    places = rank_values(counts.where(F.col("dimension") != CATEGORY), by_dimension, max(cities_top, states_top))
    places = places.where(F.col("rank") <= F.when(F.col("dimension") == CITY, cities_top).otherwise(states_top))
    return types.unionByName(places).select(*keys, "dimension", "value", "n", "rank")
