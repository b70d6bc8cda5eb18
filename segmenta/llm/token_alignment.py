"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

The byte offsets at which a token of both ends cut a text into groups; the tokens of a group are linked. Most groups are
one token of each with the same bytes. For these an array from first to second ids is made once, and the documents that
hold such a link are counted in vectors as long as the vocabulary. Only other links, of groups with several tokens, are
counted as pairs in a shuffle.

The first tokenizer is a byte-level BPE (a tokenizers JSON file, merges in the order of ids), the second a SentencePiece
model. The second puts a space before a text by itself, so the first gets it too. Special tokens in a text are plain text.

Defined results: null and empty texts, and those that a tokenizer alters, have no tokens and counts of 0; repeated rows are
documents of their own; a null doc_id is kept. Other columns are left out.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.session import new_output_dir

#: Bytes of text that are aligned together.
SLICE_BYTES = 1 << 20
#: Links of a group beyond this many are counted by distinct ids, not one by one.
LARGE = 1024
#: Up to so many pairs are sent to every task (16 bytes each); more are joined by a shuffle.
MOST_SENT = 4_000_000

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TOKENS = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, same array<int>, same_times array<bigint>, "
           "pairs array<bigint>, pair_times array<bigint>")


@dataclass
class Tokenizers:
    """The contents of both files."""

    first: bytes
    second: bytes


def read_tokenizers(folder: str, first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model") -> Tokenizers:
    """Tasks get the contents, so only the caller needs the files."""
    contents = []
    for name in (first, second):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return Tokenizers(*contents)


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and other bytes as letters from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _rendered(size: int) -> np.ndarray:
    """The digits of every id and a separator, one of `,|;` in each table; filled up with zeros."""
    width = len(str(size)) + 1
    return np.array([f"{i}{end}" for end in ",|;" for i in range(size)], f"S{width}").view(np.uint8).reshape(3, size, width)


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the second's id for the same bytes (-1: none)."""

    def __init__(self, files: Tokenizers):
        import sentencepiece
        import tiktoken

        spec, letters = json.loads(files.first), _byte_of_letter()
        special = {t["content"] for t in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the first tokenizer's merges are not in the order of its ids")
        self.first = tiktoken.Encoding("first", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]
        by_bytes = {token: i for i, token in reversed(list(enumerate(self.second_bytes)))}
        self.same = np.array([by_bytes.get(token, -1) if token else -1 for token in self.first_bytes])
        self.digits = _rendered(max(len(self.first_bytes), len(self.second_bytes)))

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of each text; none where a tokenizer alters the text."""
        first, second = [], []
        for text, b in zip(texts, self.second.encode(texts, num_threads=1)):
            a = self.first.encode_ordinary(" " + text) if text else []
            whole = (" " + text).encode()
            kept = text and all(b"".join(map(table.__getitem__, ids)) == whole for ids, table in ((a, self.first_bytes), (b, self.second_bytes)))
            first.append(a if kept else [])
            second.append(b if kept else [])
        return first, second

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """The columns of all texts. Lists are given by the text of each item and its values."""
        encoded = self.encode(texts)
        sizes = [np.array([len(x) for x in ids], np.int64) for ids in encoded]
        a, b = (np.fromiter((i for x in ids for i in x), np.int64, int(n.sum())) for ids, n in zip(encoded, sizes))
        ends = [np.cumsum(table[ids]) for table, ids in zip(self.lengths, (a, b))]
        last = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]  # tokens that end a group
        group = [np.cumsum(x) - x for x in last]
        in_a, in_b = (np.bincount(g) for g in group) if len(a) else (np.zeros(0, np.int64),) * 2
        text = np.repeat(np.arange(len(texts)), sizes[0])
        text_of_group = text[last[0]]
        groups = np.bincount(text_of_group, minlength=len(texts))
        links = np.bincount(text_of_group, in_a * in_b, len(texts)).astype(np.int64) if len(a) else groups
        return {"n_a": sizes[0], "n_b": sizes[1], "n_groups": groups, "n_links": links,
                "groups_sha256": self._digests((a, b), last, group, (in_a, in_b), sizes), **self._links(a, b, group, in_a, in_b, text_of_group)}

    def _digests(self, ids, last, group, counts, sizes) -> list[str]:
        """SHA-256 of the groups written as text; '' without tokens."""
        before_b, up_to_a = np.cumsum(counts[1]) - counts[1], np.cumsum(counts[0])
        at = [np.arange(len(ids[0])) + before_b[group[0]], np.arange(len(ids[1])) + up_to_a[group[1]]]
        id_, end = np.empty((2, len(ids[0]) + len(ids[1])), np.int64)
        for k in (0, 1):
            id_[at[k]], end[at[k]] = ids[k], last[k] * (k + 1)
        rows = self.digits[end, id_]
        written = rows[rows != 0].tobytes()
        lengths = np.concatenate(([0], np.cumsum((rows != 0).sum(axis=1))))
        bounds = lengths[np.concatenate(([0], np.cumsum(sizes[0] + sizes[1])))]
        return [hashlib.sha256(written[i : j - 1]).hexdigest() if i < j else "" for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def _links(self, a, b, group, in_a, in_b, text_of_group) -> dict[str, tuple]:
        """Distinct links of each text with their numbers: first ids of links between same bytes, and other pairs."""
        start_a, start_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        one = (in_a == 1) & (in_b == 1)
        one[one] = self.same[a[start_a[one]]] == b[start_b[one]]
        some = ~one & (in_a * in_b <= LARGE)
        repeats = np.where(some, in_b, 0)[group[0]]
        nth = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        owner = np.repeat(group[0], repeats)
        found = [(text_of_group[owner], np.repeat(a, repeats), b[start_b[owner] + nth], np.ones(len(nth), np.int64))]
        for g in np.flatnonzero(~one & ~some):
            x, m = np.unique(a[start_a[g] : start_a[g] + in_a[g]], return_counts=True)
            y, n = np.unique(b[start_b[g] : start_b[g] + in_b[g]], return_counts=True)
            found.append((np.full(len(x) * len(y), text_of_group[g]), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(m, n).ravel()))
        text, x, y, times = (np.concatenate(c) for c in zip(*found))
        same = self.same[x] == y
        ones = text_of_group[one], a[start_a[one]], np.ones(int(one.sum()), np.int64)
        alike = [np.concatenate((c, d[same])) for c, d in zip(ones, (text, x, times))]
        same_text, ids, same_times = _summed(alike[0], alike[1], alike[2], len(self.first_bytes))
        pair_text, pairs, pair_times = _summed(text[~same], (x * len(self.second_bytes) + y)[~same], times[~same], len(self.first_bytes) * len(self.second_bytes))
        return {"same": (same_text, ids), "same_times": (same_text, same_times), "pairs": (pair_text, pairs), "pair_times": (pair_text, pair_times)}


def _summed(text: np.ndarray, key: np.ndarray, times: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct keys (below span) and the sums of their times."""
    both = text * span + key
    order = np.argsort(both, kind="stable")
    both = both[order]
    start = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1]))[: len(both)])
    return both[start] // span, both[start] % span, np.add.reduceat(times[order], start) if len(start) else times[:0]


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts.to_pylist():
        held.append(text or "")
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _tokens(files: Tokenizers, text: Column) -> Column:
    """The columns of Aligner.align as a struct."""

    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(files)
        for batch in batches:
            parts = []
            for texts in _slices(batch):
                columns = []
                for name, values in (found := aligner.align(texts)).items():
                    if isinstance(values, tuple):
                        bounds = np.searchsorted(values[0], np.arange(len(texts) + 1)).astype(np.int32)
                        columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[1].astype(np.int32 if name == "same" else np.int64))))
                    else:
                        columns.append(pa.array(values))
                parts.append(pa.StructArray.from_arrays(columns, names=list(found)))
            if parts:
                yield pa.concat_arrays(parts)
            else:
                yield pa.nulls(0, pa.struct([]))

    aligned.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(aligned, _TOKENS).asNondeterministic()(text)


def _counter(size: int):
    """How many texts hold each first id in a link between same bytes, as one vector a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["same"].flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], names=["a", "n"])

    return count


def _of_same(count: np.ndarray, best: np.ndarray):
    """Number of best links and sum of counts over the links between same bytes."""

    def looked_up(same: pa.Array, times: pa.Array) -> pa.Array:
        ids, n = same.flatten().to_numpy(), times.flatten().to_numpy()
        bounds = same.offsets.to_numpy() - same.offsets[0].as_py() if len(same) else np.zeros(1, np.int64)
        sums = [np.concatenate(([0], np.cumsum(v))) for v in (n * best[ids], n * count[ids])]
        return pa.StructArray.from_arrays([pa.array(np.diff(s[bounds])) for s in sums], names=["n_best", "count_sum"])

    looked_up.__annotations__ = {"same": pa.Array, "times": pa.Array, "return": pa.Array}
    return F.arrow_udf(looked_up, "n_best bigint, count_sum bigint")


@dataclass
class Alignment:
    """documents: a row for each, with its numbers of tokens, groups and links; pairs: a (first id), b (second id) and n, the
    documents that hold them linked."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(docs: DataFrame, files: Tokenizers, most_sent: int = MOST_SENT) -> Alignment:
    """Align both tokenizers on all texts. Every text is encoded once; its distinct links are kept as a table."""
    spark, aligner = docs.sparkSession, Aligner(files)
    size, span = len(aligner.first_bytes), len(aligner.second_bytes)
    path = new_output_dir(spark, "token-links")
    (docs.select("doc_id", _tokens(files, F.col("text")).alias("t")).select(F.monotonically_increasing_id().alias("document"), "doc_id", "t.*")
     .write.option("compression", "zstd").parquet(path))
    texts = spark.read.parquet(path)
    same = texts.select("same").mapInArrow(_counter(size), "a int, n bigint").groupBy("a").agg(F.sum("n").alias("n")).checkpoint()
    pairs = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).checkpoint()
    count, best = np.zeros((2, size), np.int64)
    for row in same.toLocalIterator():
        count[row.a] = best[row.a] = row.n
    for row in pairs.groupBy(F.expr(f"int(pair div {span})").alias("a")).agg(F.max("n").alias("n")).toLocalIterator():
        best[row.a] = max(best[row.a], row.n)
    highest = spark.createDataFrame([(int(a), int(best[a])) for a in np.flatnonzero(best)], "a int, best bigint")
    rated = pairs.withColumn("a", F.expr(f"int(pair div {span})")).join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("best")).alias("is_best"))
    others = (texts.select("document", F.inline(F.arrays_zip("pairs", "pair_times"))).withColumnRenamed("pairs", "pair")
              .join(F.broadcast(rated) if pairs.count() <= most_sent else rated, "pair")
              .groupBy("document").agg(F.sum(F.expr("if(is_best, pair_times, 0)")).alias("best"), F.sum(F.expr("pair_times * n")).alias("total")))
    documents = (texts.withColumn("s", _of_same(count, count == best)("same", "same_times")).drop("same", "same_times", "pairs", "pair_times")
                 .join(others, "document", "left")
                 .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.expr("s.n_best + coalesce(best, 0)").alias("n_best"),
                         F.expr("s.count_sum + coalesce(total, 0)").alias("count_sum"), "groups_sha256"))
    of_same = spark.createDataFrame([(i, int(b)) for i, b in enumerate(aligner.same) if b >= 0], "a int, b int")
    every = same.join(F.broadcast(of_same), "a").select("a", "b", "n").unionByName(
        pairs.select(F.expr(f"int(pair div {span})").alias("a"), F.expr(f"int(pair % {span})").alias("b"), "n"))
    return Alignment(documents, every)
