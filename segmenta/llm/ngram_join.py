"""Near-duplicate classes by a T-occurrence search on word shingles.

A document's set holds its distinct shingles of five words. Two documents are linked when their sets' Jaccard
similarity reaches the threshold; a class holds what links connect.

1. Equal sets are one set from here on.
2. Sets that may be linked meet: they share one of BANDS keys, each made of ROWS minimum hashes. Two sets at
   exactly 0.8 share none with a chance of one in a million; above 0.8 the chance falls fast.
3. What keys connect forms a neighbourhood. Its documents are searched in one task, or, where it is large, in one task
   for each pair of its parts of PART_SETS sets, so that every two sets meet and no task is unbounded.
4. The search is exact. A set needs T shared shingles with another. The longest inverted lists are set aside; the short
   ones are merged, and what occurs there often enough is looked up in the long ones (DivideSkip). Sets leave the
   lists once a link to their class is known, so a large group of near copies takes few searches.

Defined results: texts without words have an empty set and a class of their own; texts with fewer than five words have
one shingle, all their words; null ids are never the class id while another is there; repeated rows are in one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.components import connected_components
from segmenta.llm.wordhash import Words, hashed_words, mix, ngrams

SHINGLE = 5
#: Similarity, in hundredths, from which on two documents are linked.
SIMILAR = 80
BANDS, ROWS = 26, 4
#: Sets in a part of a large neighbourhood.
PART_SETS = 4096

_RANDOM = np.random.Generator(np.random.PCG64(7))
_TURN = _RANDOM.integers(0, 1 << 32, (BANDS, ROWS), dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 1 << 31, (BANDS, ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(words: Words, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending within each document of the slice, and each document's bounds in them."""
    grams = ngrams(words.hashes, n)
    sets, lengths = [], np.diff(words.bounds)
    for start, length in zip(words.bounds[:-1], lengths):
        if length >= n:
            sets.append(np.unique(grams[start : start + length - n + 1]))
        else:
            sets.append(ngrams(words.hashes[start : start + length], int(length)) if length else grams[:0])
    return np.concatenate(sets) if sets else grams[:0], np.cumsum([0] + [len(s) for s in sets])


def _digests(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, two sums that don't depend on order."""
    sums = [np.concatenate(([0], np.cumsum(mix(values + np.uint64(k)), dtype=np.uint64))).astype(np.uint64) for k in (1, 2)]
    return np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], 1).view(np.int64)


def _band_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of BANDS keys for each non-empty set."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1][np.diff(bounds) > 0]
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for b in range(BANDS):
        for r in range(ROWS):
            least = np.minimum.reduceat((short ^ _TURN[b, r]) * _FACTOR[b, r], starts)
            keys[:, b] = mix(keys[:, b] * np.uint64(31) + least + np.uint64(b + 1))
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        counts, digests, keys = [], [], []
        for words in hashed_words(texts, lower=True):
            values, bounds = shingle_sets(words)
            size = np.diff(bounds)
            counts.append(size)
            digests.append(_digests(values, bounds))
            some = np.zeros((len(size), BANDS), np.int64)
            if len(values):
                some[size > 0] = _band_keys(values, bounds)
            keys.append(some)
        n = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        d = np.concatenate(digests) if digests else np.zeros((0, 2), np.int64)
        flat = np.concatenate(keys).ravel() if keys else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * BANDS), pa.array(flat))
        yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(d[:, 0].copy()), pa.array(d[:, 1].copy()), lists], names=["n", "d1", "d2", "keys"])


_signatures.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}


class Search:
    """Inverted lists over some sets; sets can be taken out."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.size = sets, np.array([len(s) for s in sets])
        self.inside = np.ones(len(sets), bool)
        self._build()

    def _build(self) -> None:
        who = np.flatnonzero(self.inside)
        self.built = self.left = len(who)
        values = np.concatenate([self.sets[i] for i in who]) if len(who) else np.zeros(0, np.uint64)
        order = np.argsort(values, kind="stable")
        self.owner = np.repeat(who, self.size[who])[order]
        self.values, first = np.unique(values[order], return_index=True)
        self.first = np.append(first, len(values))

    def remove(self, which: np.ndarray) -> None:
        self.inside[which] = False
        self.left -= len(which)
        if self.left < self.built // 2:
            self._build()

    def linked(self, query: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
        """The sets inside whose similarity with the query reaches the threshold."""
        if not self.left or not len(query):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.values, query), len(self.values) - 1)
        at = at[self.values[at] == query]
        least = -(-similar * len(query) // 100)  # shared shingles that any linked set needs
        if len(at) < least:
            return np.zeros(0, np.int64)
        length = self.first[at + 1] - self.first[at]
        order = np.argsort(length, kind="stable")
        short = at[order[: len(at) - (least - 1) * 9 // 10]]
        aside = len(at) - len(short)
        count = self.first[short + 1] - self.first[short]
        place = np.repeat(self.first[short] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
        found, hits = np.unique(self.owner[place], return_counts=True)
        size = self.size[found]
        needed = -(-similar * (len(query) + size) // (100 + similar))
        likely = self.inside[found] & (hits + aside >= needed) & (100 * size >= similar * len(query)) & (similar * size <= 100 * len(query))
        found, hits, needed = found[likely], hits[likely], needed[likely]
        if aside and len(found):
            long = self.values[at[order[len(short) :]]]
            for i, who in enumerate(found):
                own = self.sets[who]
                hits[i] += int((own[np.minimum(np.searchsorted(own, long), len(own) - 1)] == long).sum())
        return found[hits >= needed]


def links_between_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which any links connect: a tree for each class."""
    search, links = Search(sets), []
    for start in range(len(sets)):
        if not search.inside[start]:
            continue
        search.remove(np.array([start]))
        queue = [start]
        while queue and search.left:
            here = queue.pop()
            found = search.linked(sets[here])
            if len(found):
                search.remove(found)
                links += [(here, int(x)) for x in found]
                queue += found.tolist()
    return links


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each task id; rows come sorted by it."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    current, ids, sets = None, [], []

    def done() -> pa.RecordBatch:
        links = links_between_sets(sets) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[x[k]] for x in links], pa.int64()) for k in (0, 1)], schema=schema)

    for batch in batches:
        own = []
        for words in hashed_words(batch["text"], lower=True):
            values, bounds = shingle_sets(words)
            own += [values[a:b].copy() for a, b in zip(bounds[:-1], bounds[1:])]
        for task, node, values in zip(batch["task"].to_pylist(), batch["node"].to_pylist(), own):
            if task != current:
                if len(sets) > 1:
                    yield done()
                current, ids, sets = task, [], []
            ids.append(node)
            sets.append(values)
    if len(sets) > 1:
        yield done()


def near_duplicate_classes(docs: DataFrame, part_sets: int = PART_SETS) -> DataFrame:
    """For every row: doc_id, n_shingles and component_id, the smallest doc_id of its class."""
    signature = F.arrow_udf(_signatures, "n bigint, d1 bigint, d2 bigint, keys array<bigint>").asNondeterministic()
    rows = docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*").checkpoint()
    # a set is known by the smallest doc_id that has it; sets that only rows without doc_id have are joined to nothing
    nodes = rows.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("node"))
    keyed = (rows.where("n > 0 and doc_id is not null").join(nodes.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
             .select(F.col("doc_id").alias("node"), F.explode("keys").alias("key")))
    first = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("key", "a")
    areas = connected_components(keyed.join(first, "key").where("node > a").select("a", F.col("node").alias("b")).distinct()).checkpoint()
    parts = (areas.groupBy("component").agg(F.count("*").alias("sets")).select("component", F.ceil(F.col("sets") / part_sets).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tasks = (areas.join(parts, "component").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where("parts = 1 or other <> part")
             .select("node", F.struct("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).alias("pair")))
    work = (docs.select(F.col("doc_id").alias("node"), "text").join(tasks, "node")
            .select(F.xxhash64("pair").alias("task"), "node", "text"))
    links = (work.repartition("task").sortWithinPartitions("task", "node")
             .mapInArrow(_search_groups, "a bigint, b bigint"))
    classes = connected_components(links)
    labels = nodes.join(classes, "node", "left").select("n", "d1", "d2", F.coalesce("component", "node").alias("component_id"))
    return (rows.select("doc_id", "n", "d1", "d2").join(labels, ["n", "d1", "d2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
