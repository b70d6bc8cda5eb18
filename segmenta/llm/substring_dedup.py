"""Removal of long passages that a document with a smaller id already has: seed and extend.

A window is WINDOW consecutive words. Its seed is the smallest hash among its SEED-word sequences (winnowing), so equal
windows have equal seeds, and neighbouring windows mostly share theirs.

1. Documents are joined on their seeds. Whole copies are set aside first: all they have is repeated.
2. Where a seed occurs in two documents or more, the match is extended both ways: every window around the seed is
   compared on all its words, and the smallest doc_id that has it is found.
3. Overlapping windows merge to maximal repeats, whose words go from all documents but the first.

Defined results: null texts have no words; shorter documents keep all words; repeats within one document stay; rows
without doc_id keep all their words and cost others none; rows that share a doc_id are judged against other ids alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.wordhash import hashed_words, mix, ngrams

#: Words in a window: the length from which on a repeated passage goes.
WINDOW = 50
#: Words in a seed.
SEED = 8


def window_seeds(hashes: np.ndarray, window: int, seed: int) -> np.ndarray:
    """For each window of a document, the smallest hash of a word sequence of seed words in it."""
    least, length, wanted = ngrams(hashes, seed), 1, window - seed + 1
    while length * 2 <= wanted:
        least, length = np.minimum(least[:-length], least[length:]), length * 2
    rest = wanted - length
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    bounds = np.cumsum([0] + [len(v) for v in values]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(values) if values else np.zeros(0, np.int64), kind))


def _seeder(window: int, seed: int):
    def seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """n: words; d1, d2: digest of all of them; seeds: the distinct seeds of its windows."""
        for texts in batches:
            count, digests, found = [], [], []
            for words in hashed_words(texts):
                for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                    own = words.hashes[a:b]
                    count.append(b - a)
                    place = np.arange(b - a, dtype=np.uint64)
                    digests.append([mix(own + (place * np.uint64(2) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) for k in (1, 1 << 40)])
                    found.append(np.unique(window_seeds(own, window, seed)).view(np.int64) if b - a >= window else np.zeros(0, np.int64))
            d = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.StructArray.from_arrays([pa.array(np.array(count, np.int64)), pa.array(d[:, 0].copy()), pa.array(d[:, 1].copy()),
                                              _lists(found, pa.int64())], names=["n", "d1", "d2", "seeds"])

    seeds.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(seeds, "n bigint, d1 bigint, d2 bigint, seeds array<bigint>").asNondeterministic()


def _extender(window: int, seed: int):
    def extend(texts: pa.Array, shared: pa.Array) -> pa.Array:
        """The places and hashes of all windows around seeds that other documents share."""
        places, hashes, i = [], [], 0
        for words in hashed_words(texts):
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                own = words.hashes[a:b]
                at = np.flatnonzero(np.isin(window_seeds(own, window, seed).view(np.int64), shared[i].values.to_numpy())) if b - a >= window else np.zeros(0, np.int64)
                places.append(at)
                hashes.append(ngrams(own, window).view(np.int64)[at] if len(at) else at)
                i += 1
        return pa.StructArray.from_arrays([_lists(places, pa.int32()), _lists(hashes, pa.int64())], names=["places", "hashes"])

    extend.__annotations__ = {"texts": pa.Array, "shared": pa.Array, "return": pa.Array}
    return F.arrow_udf(extend, "places array<int>, hashes array<bigint>").asNondeterministic()


def _remover(window: int):
    def remove(texts: pa.Array, starts: pa.Array, copy: pa.Array) -> pa.Array:
        """The words left without those in the windows; copy: nothing is left."""
        kept, count, removed, i = [], [], [], 0
        copy = copy.to_pylist()
        for words in hashed_words(texts):
            data = words.data.tobytes()
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                keep = np.ones(b - a, bool)
                own = starts[i].values.to_numpy()
                if copy[i]:
                    keep[:] = False
                elif len(own):
                    edge = np.zeros(b - a + 1, np.int64)
                    own = np.unique(own)
                    edge[own] += 1
                    edge[own + window] -= 1
                    keep = np.cumsum(edge)[:-1] == 0
                span = data[words.starts[a] : words.ends[b - 1]].split() if b > a else []
                kept.append(b" ".join(span if keep.all() else [w for w, k in zip(span, keep) if k]))
                count.append(b - a)
                removed.append(int((~keep).sum()))
                i += 1
        return pa.StructArray.from_arrays([pa.array(np.array(count, np.int64)), pa.array(np.array(removed, np.int64)), pa.array(kept, pa.binary()).cast(pa.string())],
                                          names=["n_words", "n_removed", "kept"])

    remove.__annotations__ = {"texts": pa.Array, "starts": pa.Array, "copy": pa.Array, "return": pa.Array}
    return F.arrow_udf(remove, "n_words bigint, n_removed bigint, kept string").asNondeterministic()


def repeated_windows(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """For documents with repeated passages: doc_id, copy (a smaller doc_id has the same words) and starts of windows."""
    rows = (docs.where("doc_id is not null").select("doc_id", _seeder(window, seed)("text").alias("s")).select("doc_id", "s.*")
            .where(F.col("n") >= window)).checkpoint()
    first = rows.groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = (rows.select("doc_id", "n", "d1", "d2").join(first, ["n", "d1", "d2"]).where("doc_id > first")
              .groupBy("doc_id").agg(F.lit(True).alias("copy"))).checkpoint()
    seeds = rows.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("seeds").alias("seed"))
    shared = seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("seed")
    joined = seeds.join(shared, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("shared"))
    around = (docs.select("doc_id", "text").join(joined, "doc_id")
              .select("doc_id", _extender(window, seed)("text", "shared").alias("w"))
              .select("doc_id", F.explode(F.arrays_zip("w.places", "w.hashes")).alias("w")).select("doc_id", "w.places", "w.hashes"))
    owners = around.groupBy("hashes").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").select("hashes", "owner")
    starts = around.join(owners, "hashes").where("owner < doc_id").groupBy("doc_id").agg(F.collect_list("places").alias("starts"))
    return starts.select("doc_id", F.lit(False).alias("copy"), "starts").unionByName(
        copies.select("doc_id", "copy", F.array().cast("array<int>").alias("starts")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Every row as `row`, with n_words, n_removed and `kept`, the words left, joined by one space."""
    repeats = repeated_windows(docs, window, seed).withColumnRenamed("doc_id", "id")
    return (docs.select(F.struct("*").alias("row")).join(repeats, F.col("row.doc_id") == F.col("id"), "left")
            .select("row", _remover(window)("row.text", F.coalesce("starts", F.array().cast("array<int>")), F.coalesce("copy", F.lit(False))).alias("r"))
            .select("row", "r.*"))
