"""Sets of items that many rows have in common, found level by level.

A row can only have a frequent set of some size if it has two frequent sets of one item less that differ in their last
item. So each level adds to the rows' sets of the level before one more item of the same row, where that makes two such
sets, counts the results, and keeps the frequent ones. Rows without any drop out, and no set is ever guessed that no row
has. Every set carries the row's later items along, so the rows themselves are never shuffled.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.session import new_output_dir

SCHEMA = "items array<string>, n long"


def _kept(sets: DataFrame) -> DataFrame:
    """``sets`` written and read back: Spark then knows their size, and sends them to every task while they are small."""
    path = new_output_dir(sets.sparkSession, "item-sets")
    sets.write.parquet(path)
    return sets.sparkSession.read.schema(sets.schema).parquet(path)


def _with_next(held: DataFrame, name: str) -> DataFrame:
    """A row for each item of ``rest``, as ``name``; ``rest`` then has those after it."""
    return (held.select("*", F.posexplode("rest").alias("nth", name))
            .withColumn("rest", F.slice("rest", F.col("nth") + 2, F.size("rest"))).drop("nth"))


def frequent_sets(rows: DataFrame, least_share: float) -> DataFrame:
    """``(items, size, n, share, lift)`` of all sets of two or more items that at least this share of the rows has.

    ``rows`` has a column ``items``, a list of different items (null: none). ``lift`` is the share against that of
    independent items. Items are in byte order.
    """
    rows = rows.select(F.array_sort("items").alias("rest")).checkpoint()
    total = rows.count()
    least = max(1, int((Decimal(str(least_share)) * total).to_integral_value(ROUND_CEILING)))
    held = _with_next(rows.select(F.array().cast("array<string>").alias("head"), "rest"), "last")
    levels = []
    while True:
        frequent = _kept(held.groupBy("head", "last").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
        if frequent.isEmpty():
            break
        levels.append(frequent.select(F.concat("head", F.array("last")).alias("items"), "n"))
        held = held.where(F.size("rest") > 0).join(frequent.select("head", "last"), ["head", "last"]).checkpoint()
        held = (_with_next(held, "next").where("last < next").join(frequent.select("head", F.col("last").alias("next")), ["head", "next"])
                .select(F.concat("head", F.array("last")).alias("head"), F.col("next").alias("last"), "rest"))
    if not levels:
        levels = [rows.sparkSession.createDataFrame([], SCHEMA)]
    single = levels[0].select(F.get("items", F.lit(0)).alias("item"), F.log(F.col("n") / total).alias("chance"))
    return (reduce(DataFrame.unionByName, levels).where(F.size("items") > 1).withColumn("item", F.explode("items")).join(single, "item")
            .groupBy("items", "n").agg(F.sum("chance").alias("chance"))
            .select("items", F.size("items").alias("size"), "n", (F.col("n") / total).alias("share"),
                    (F.col("n") / total / F.exp("chance")).alias("lift")))
