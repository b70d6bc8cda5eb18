"""Mixing sources to target word counts with a multivariate-hypergeometric splitting tree.

Each source's documents are dealt by a hash to permuted blocks. A source whose target is r times its size gives every
block floor(r) times and a prefix of its permuted blocks once more; the last block of the prefix gives only the
documents up to a hash limit, so the target is met to within about half a document. The tree then halves the blocks
owed again and again: each node draws half of its blocks without replacement, which splits its quotas between its two
children exactly. A leaf is an output shard; it takes the next disjoint blocks of each source, and shuffles locally.

The tree gets deeper as the corpus grows, so shards and blocks keep a size that one task can sort. What the tree and the
joins carry has one row per source and block.

Defined results: null and empty texts have size 0 and are drawn like others; a null source is a source of its own,
after all others; repeated rows are drawn alike; no documents, no rows; all other columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The output has 2 ** LEVELS shards, or more where they would hold more than SHARD_WORDS words.
LEVELS, SHARD_WORDS = 6, 32_000_000
#: Blocks of each source for every shard.
BLOCKS = 4

_UNIFORM = "shiftrightunsigned(xxhash64({seed}L, node, s.no, i), 11) / 9007199254740992D"


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Targets for (source, source_size): shares of all words by weight, at most `most` times a source's size.

    Weights go to the sources in code point order, null last, and repeat. What a full source can't take goes to the
    others by weight. Sorted by how soon they fill, the level at which the others stop is the largest of
    (words left) / (weight left).
    """
    every = Window.partitionBy()  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("no") - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(most)
    before = Window.orderBy(full / F.col("weight"), "no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (totals.withColumn("no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("weight", weight).withColumn("level", left / weight_left)
            .withColumn("target", F.least(full, F.col("weight") * F.max("level").over(every)))
            .select("source", "no", "source_size", "target"))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal the blocks that each source owes, rows (no, owed), to 2 ** levels shards: rows (no, shard, quota)."""
    # Each block of a node is taken with probability (still needed) / (still to come): a draw without replacement.
    inner = (f"aggregate(if(s.owed > 0, sequence(1L, s.owed), array()), named_struct('come', a.come, 'need', a.need), "
             f"(b, i) -> named_struct('come', b.come - 1, 'need', b.need - if({_UNIFORM.format(seed=seed)} * b.come < b.need, 1L, 0L)))")
    taken = (f"aggregate(owed, named_struct('come', total, 'need', total div 2, 'left', cast(array() as array<bigint>)), "
             f"(a, s) -> aggregate(array({inner}), a, (x, c) -> named_struct('come', c.come, 'need', c.need, "
             f"'left', array_append(x.left, a.need - c.need))), a -> a.left)")
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("no", "owed"))).alias("owed")).select(F.lit(1).cast("long").alias("node"), "owed")
    for _ in range(levels):
        nodes = (nodes.withColumn("total", F.expr("aggregate(owed, 0L, (n, s) -> n + s.owed)"))
                 .withColumn("left", F.expr(taken))
                 .select(F.explode(F.expr("array(named_struct('node', 2 * node, 'owed', zip_with(owed, left, (s, n) -> named_struct('no', s.no, 'owed', n))),"
                                          "named_struct('node', 2 * node + 1, 'owed', zip_with(owed, left, (s, n) -> named_struct('no', s.no, 'owed', s.owed - n))))")).alias("n"))
                 .select("n.node", "n.owed"))
    return (nodes.select((F.col("node") - (1 << levels)).cast("int").alias("shard"), F.explode("owed").alias("s"))
            .select("s.no", "shard", F.col("s.owed").alias("quota")))


def tree_levels(words: int) -> int:
    """How often the mix of so many words is halved."""
    return max(LEVELS, math.ceil(math.log2(max(1, words) / SHARD_WORDS)))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """Columns source, key (a document's place in its source's permutation) and size, before `row`."""
    key = F.xxhash64(F.lit(seed).cast("long"), "doc_id", F.length("text"))
    return docs.select("source", key.alias("key"), word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))


def _in_blocks(rows: DataFrame, levels: int) -> DataFrame:
    return rows.withColumn("block", F.pmod("key", F.lit(BLOCKS << levels)).cast("int"))


def plan_draws(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, levels: int = LEVELS,
               seed: int = 1) -> DataFrame:
    """For each (source, block): source_size, target and draws, an array of (shard, copy, limit).

    sizes: source, block, key and size of every document. A draw takes the block's documents with keys up to limit.
    """
    by_block = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(by_block.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    order = Window.partitionBy("no").orderBy("block")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    placed = (by_block.join(targets, by_block.source.eqNullSafe(targets.source)).drop(targets.source)
              .withColumn("rounds", rounds.cast("long")).withColumn("place", F.row_number().over(order) - 1)
              .withColumn("blocks", F.count("*").over(Window.partitionBy("no")))
              .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size") - F.sum("words").over(order) + F.col("words"))
              .withColumn("copies", F.col("rounds") + F.when(F.col("rest") > 0, 1).otherwise(0)))
    quotas = placed.groupBy("no").agg(F.sum("copies").alias("owed"))
    turn = Window.partitionBy("no").orderBy("shard")
    shards = (split_quotas(quotas, levels, seed).withColumn("end", F.sum("quota").over(turn)).where("quota > 0")
              .select("no", "shard", F.explode(F.expr("sequence(end - quota, end - 1)")).alias("turn")))
    # the documents of the last, partly taken blocks: at most one block of each source
    cut = placed.where("rest > 0 and rest < words").select(F.col("source").alias("cut_source"), F.col("block").alias("cut_block"), "rest")
    so_far = Window.partitionBy("source", "block").orderBy("key")
    limits = (sizes.join(cut, sizes.source.eqNullSafe(cut.cut_source) & (sizes.block == cut.cut_block))
              .withColumn("fits", F.sum("size").over(so_far) - F.col("size") / 2 <= F.col("rest"))
              .groupBy("source", "block").agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("key"))), F.lit(-(1 << 63))).alias("limit"))
              .select(F.col("source").alias("limit_source"), F.col("block").alias("limit_block"), "limit"))
    draws = (placed.where("copies > 0").withColumn("copy", F.explode(F.expr("sequence(0L, copies - 1)")))
             .withColumn("turn", F.col("copy") * F.col("blocks") + F.col("place")).join(shards, ["no", "turn"])
             .join(limits, F.col("source").eqNullSafe(F.col("limit_source")) & (F.col("block") == F.col("limit_block")), "left")
             .withColumn("limit", F.when(F.col("copy") < F.col("rounds"), F.lit((1 << 63) - 1)).otherwise(F.coalesce("limit", F.lit((1 << 63) - 1))))
             .groupBy("no", F.col("block").alias("b")).agg(F.array_sort(F.collect_list(F.struct("shard", "copy", "limit"))).alias("draws")))
    return (placed.join(draws, (placed.no == draws.no) & (placed.block == draws.b), "left")
            .select("source", "block", "source_size", "target", F.coalesce("draws", F.array().cast("array<struct<shard:int,copy:bigint,`limit`:bigint>>")).alias("draws")))


def _drawn(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.select(F.col("source").alias("plan_source"), F.col("block").alias("plan_block"), "source_size", "target", "draws")
    return (rows.join(plan, rows.source.eqNullSafe(plan.plan_source) & (rows.block == plan.plan_block))
            .withColumn("draws", F.expr("filter(draws, d -> key <= d.limit)")))


def _levels(sizes: DataFrame) -> int:
    return tree_levels(sizes.agg(F.sum("size")).first()[0] or 0)


def words_taken(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, levels: int | None = None,
                seed: int = 1) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (words that the mix takes, repeats counted) and shards."""
    rows = _keyed(docs, seed).select("row.doc_id", "source", "key", "size").checkpoint()
    levels = _levels(rows) if levels is None else levels
    rows = _in_blocks(rows, levels)
    plan = plan_draws(rows, weights, most, levels, seed)
    return _drawn(rows, plan).select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
                                     F.expr("transform(draws, d -> d.shard)").alias("shards"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, levels: int | None = None,
        seed: int = 1) -> DataFrame:
    """The mix itself: the drawn rows, repeats included, with `mix_shard` and `mix_copy`, each shard in random order."""
    rows = _keyed(docs, seed)
    sizes = rows.select("source", "key", "size").checkpoint()
    levels = _levels(sizes) if levels is None else levels
    plan = plan_draws(_in_blocks(sizes, levels), weights, most, levels, seed)
    drawn = _drawn(_in_blocks(rows, levels), plan).select("row", "key", F.explode("draws").alias("d"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("mix_shard", "mix_copy")]
    return (drawn.repartition(F.col("d.shard"))
            .sortWithinPartitions("d.shard", F.xxhash64("key", "d.copy", "d.shard"))
            .select(*kept, F.col("d.shard").alias("mix_shard"), F.col("d.copy").alias("mix_copy")))
