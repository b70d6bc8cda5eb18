"""Where a kind of business is scarce for the number of residents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.operators.ordering import with_global_position


def fewest_for_population(counts: DataFrame, areas: DataFrame, count: int = 5) -> DataFrame:
    """For each tag the ``count`` areas that fall furthest below an even spread over all residents.

    ``counts`` holds ``tag, zip, n`` for the areas that have the tag; ``areas`` holds every area once, as
    ``zip, population`` with residents in each. Returns ``tag, rank, zip, population, n, expected``. Shortages,
    ``expected - n``, are compared at six decimals; the smaller zip wins a tie.

    Of the areas without a tag, those with most residents lack most. So for a tag that m areas have, only the m + count
    largest areas can be among the first, with areas that tie with the last of these. No tag meets all areas.
    """
    ranked = with_global_position(areas.select(F.struct(-F.col("population"), "zip").alias("order"), "zip", "population"), "order").drop("order")
    people, last = areas.agg(F.sum("population")).scalar(), areas.agg(F.count("*")).scalar()
    tags = (counts.groupBy("tag").agg(F.sum("n").alias("businesses"), F.count("*").alias("found"))
            .select("tag", "businesses", F.least(F.col("found") + count, last).alias("reach")))
    largest = tags.withColumn("position", F.explode(F.sequence(F.lit(1).cast("long"), "reach"))).join(ranked, "position")
    edge = tags.join(ranked, tags.reach == ranked.position).select("tag", "businesses", "reach", "population")
    tied = F.greatest(F.lit(1).cast("long"), F.floor(F.col("population") - 1e-6 * people / F.col("businesses")) - 1)
    level = (edge.withColumn("population", F.explode(F.sequence(tied, F.col("population").cast("long"))))
             .join(ranked, "population").where("position > reach"))
    columns = ["tag", "businesses", "zip", "population"]
    short = F.round(F.col("expected") - F.col("n"), 6).desc()
    return (largest.select(*columns).unionByName(level.select(*columns)).join(counts, ["tag", "zip"], "left")
            .select("tag", "zip", F.col("population").cast("int").alias("population"), F.coalesce("n", F.lit(0)).alias("n"),
                    (F.col("population") * F.col("businesses") / people).alias("expected"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("tag").orderBy(short, "zip")))
            .where(F.col("rank") <= count).select("tag", "rank", "zip", "population", "n", "expected"))
