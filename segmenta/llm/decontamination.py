"""Benchmark passages in documents, found by the q-gram lemma and verified by banded alignment.

A benchmark text of n characters that occurs in a document with at most e edits leaves at least n + 1 - q * (e + 1) of
its q-grams in place, all on diagonals (document position less benchmark position) that differ by e at most. So shared
q-grams are counted in overlapping bands of diagonals; bands that reach the bound are aligned within the band.

Overlapping stretches of each text are searched for in the same way, so that a document with only a part of it is found.

Texts are compared in lower case with each run of white space as one space. Defined results: null and empty documents
match nothing; benchmark items that are null or shorter than q characters match nothing; repeated items are each
reported; repeated rows get equal results; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.wordhash import ngrams

#: Characters in a q-gram.
Q = 8
#: Edits allowed, as a share of a benchmark text's characters.
EDITS = 0.1
#: Characters of a stretch, and from one to the next: a part of STRETCH + STEP - 1 characters holds a whole stretch.
STRETCH, STEP = 64, 32
#: Characters of benchmark texts searched for in one pass; more take further passes. This bounds what tasks are sent.
PASS_CHARS = 4_000_000
#: Characters of documents that are searched together.
SLICE_CHARS = 1 << 17

_BITS = 22
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    return ngrams((codes.astype(np.uint64) + np.uint64(1)) * _SPREAD, q)


@dataclass
class Index:
    """Where each q-gram of the benchmark occurs: places[first[i]:first[i + 1]] for the i-th of the sorted grams."""

    ids: np.ndarray
    codes: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    items: np.ndarray
    places: np.ndarray
    known: np.ndarray
    shift: np.ndarray
    q: int


def build_index(items: list[tuple[int, str | None]], q: int = Q, edits: float = EDITS) -> Index:
    kept = [(i, _codes(t)) for i, text in items if i is not None and len(t := plain(text)) >= q]
    codes = [c for _, c in kept]
    lengths = np.array([len(c) for c in codes], np.int64)
    allowed = np.minimum((lengths * edits).astype(np.int64), np.maximum(0, (lengths - q) // q))
    grams = [_grams(c, q) for c in codes]
    every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
    order = np.argsort(every, kind="stable")
    unique, first = np.unique(every[order], return_index=True)
    known = np.zeros(1 << _BITS, bool)
    known[unique >> np.uint64(64 - _BITS)] = True
    return Index(np.array([i for i, _ in kept], np.int64), codes, allowed, lengths + 1 - q * (allowed + 1), unique,
                 np.append(first, len(every)), np.repeat(np.arange(len(codes)), [len(g) for g in grams])[order],
                 np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, int)])[order], known,
                 np.array([int(e).bit_length() for e in allowed], np.int64), q)


def aligned_edits(items: list[np.ndarray], parts: list[np.ndarray], width: int) -> np.ndarray:
    """For each item, the fewest edits between it and any stretch of its part of a text, all pairs in step.

    A part begins at the first of `width` diagonals and is as long as item and band; 0 in it equals no character.
    """
    lengths = np.array([len(x) for x in items])
    longest = int(lengths.max())
    item, text = np.full((len(items), longest), 1, np.uint32), np.zeros((len(items), longest + width), np.uint32)
    for i, (x, y) in enumerate(zip(items, parts)):
        item[i, : len(x)] = x
        text[i, : len(y)] = y
    steps = np.arange(width, dtype=np.int32)
    row = np.zeros((len(items), width), np.int32)
    best = np.zeros(len(items), np.int32)
    for i in range(longest):
        here = row + (text[:, i : i + width] != item[:, i : i + 1])
        np.minimum(here[:, :-1], row[:, 1:] + 1, out=here[:, :-1])
        row = np.minimum.accumulate(here - steps, axis=1) + steps
        if (done := lengths == i + 1).any():
            best[done] = row[done].min(axis=1)
    return best


def _part(text: np.ndarray, start: int, length: int) -> np.ndarray:
    """text[start:start + length], with 0 for what lies before the text."""
    return np.concatenate((np.zeros(min(length, max(0, -start)), np.uint32), text[max(0, start) : max(0, start + length)]))


def _search(text: np.ndarray, bounds: np.ndarray, index: Index) -> dict[tuple[int, int], int]:
    """{(document, item): edits} for documents joined in one array; bounds are their first positions."""
    grams = _grams(text, index.q)
    at = np.flatnonzero(index.known[grams >> np.uint64(64 - _BITS)])
    slot = np.minimum(np.searchsorted(index.grams, grams[at]), max(0, len(index.grams) - 1))
    same = index.grams[slot] == grams[at]
    at, slot = at[same], slot[same]
    count = index.first[slot + 1] - index.first[slot]
    posting = np.repeat(index.first[slot] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    item = index.items[posting]
    band = (np.repeat(at, count) - index.places[posting] + (1 << 40)) >> index.shift[item]
    key = (item << 42) | band
    key, hits = np.unique(key, return_counts=True)
    # a band reaches over the next one, so that each run of diagonals lies within some band
    next_hits = np.append(np.where(key[1:] == key[:-1] + 1, hits[1:], 0), 0) if len(key) else hits
    likely = key[hits + next_hits >= index.needed[key >> 42]]
    which = likely >> 42
    start = ((likely & ((1 << 42) - 1)) << index.shift[which]) - (1 << 40)
    middle = np.maximum(0, start) + np.array([len(index.codes[i]) for i in which], np.int64) // 2
    document = np.minimum(np.searchsorted(bounds, middle, "right"), len(bounds) - 1) - 1
    found: dict[tuple[int, int], int] = {}
    for shift in np.unique(index.shift[which]):
        width, group = 2 << int(shift), np.flatnonzero(index.shift[which] == shift)
        for some in np.array_split(group, len(group) // 512 + 1):
            items = [index.codes[i] for i in which[some]]
            parts = [_part(text[bounds[d] : bounds[d + 1] - 1], int(s - bounds[d]), len(x) + width)
                     for d, s, x in zip(document[some], start[some], items)]
            for d, i, edits in zip(document[some], which[some], aligned_edits(items, parts, width)):
                if edits <= index.edits[i]:
                    found[int(d), int(i)] = min(int(edits), found.get((int(d), int(i)), int(edits)))
    return found


def matches(texts: list[str | None], index: Index) -> list[list[dict]]:
    """For each text, the benchmark items it contains, with their edits."""
    out: list[list[dict]] = [[] for _ in texts]
    i = 0
    while i < len(texts) and len(index.ids):
        group, total, first = [], 0, i
        while i < len(texts) and (not group or total < SLICE_CHARS):
            group.append(plain(texts[i]))
            total += len(group[-1]) + 1
            i += 1
        bounds = np.cumsum([0] + [len(t) + 1 for t in group])
        for (document, item), edits in sorted(_search(_codes("\0".join(group) + "\0"), bounds, index).items()):
            out[first + document].append({"item_id": int(index.ids[item]), "edits": edits})
    return out


def stretches(items: list[tuple[int, str | None]]) -> list[tuple[int, int, str]]:
    """Item, first character and text of the overlapping stretches of all longer items; the last one ends with its item."""
    out = []
    for item_id, text in items:
        text = plain(text)
        if item_id is not None and len(text) > STRETCH:
            last = len(text) - STRETCH
            out += [(item_id, at, text[at : at + STRETCH]) for at in (*range(0, last, STEP), last)]
    return out


def joined_parts(found: list[tuple[int, int]]) -> list[dict]:
    """Parts of items from the stretches (item, first character) found; those that overlap or touch are one part."""
    out: list[dict] = []
    for item_id, first in sorted(found):
        if out and out[-1]["item_id"] == item_id and first <= out[-1]["first"] + out[-1]["length"]:
            out[-1]["length"] = first + STRETCH - out[-1]["first"]
        else:
            out.append({"item_id": item_id, "first": first, "length": STRETCH})
    return out


def _matcher(items: list[tuple[int, str | None]], q: int, edits: float, text: Column) -> Column:
    pieces = stretches(items)
    index, part_index = build_index(items, q, edits), build_index([(i, t) for i, (_, _, t) in enumerate(pieces)], q, edits)
    places = [x[:2] for x in pieces]
    leak = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
    part = pa.list_(pa.struct([("item_id", pa.int64()), ("first", pa.int32()), ("length", pa.int32())]))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            leaks, parts = matches(texts, index), []
            for whole, found in zip(leaks, matches(texts, part_index)):
                known = {x["item_id"] for x in whole}
                parts.append(joined_parts([p for x in found if (p := places[x["item_id"]])[0] not in known]))
            yield pa.StructArray.from_arrays([pa.array(leaks, leak), pa.array(parts, part)], names=["leaks", "parts"])

    search.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "leaks array<struct<item_id:bigint,edits:int>>, parts array<struct<item_id:bigint,first:int,length:int>>"
    return F.arrow_udf(search, kind).asNondeterministic()(text)


def _passes(benchmark: DataFrame, most: int) -> Iterator[list[tuple[int, str | None]]]:
    block, chars = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        if block and chars + len(text or "") > most:
            yield block
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text or "")
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, q: int = Q, edits: float = EDITS,
               pass_chars: int = PASS_CHARS) -> DataFrame:
    """Every row as `row`, with `leaks`: an array of (item_id, edits) of the benchmark texts it contains, and `parts`: an
    array of (item_id, first, length) of the characters it contains of others."""
    found = [_matcher(block, q, edits, F.col("text")).alias(f"found{i}") for i, block in enumerate(_passes(benchmark, pass_chars))]
    searched = docs.select(F.struct("*").alias("row"), *found)
    return searched.select("row", *[F.concat(*[F.col(f"found{i}.{name}") for i in range(len(found))]).alias(name) for name in ("leaks", "parts")])
