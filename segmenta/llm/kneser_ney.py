"""Word bigram model with interpolated modified Kneser-Ney smoothing, counted in Spark and memory-mapped by workers.

Counting tasks emit sorted blocks of distinct bigrams for each range of hashes; merging tasks add them up and write
sorted hash arrays to a shared folder: bigrams with counts, contexts with their totals and numbers of rare successors,
and words with the number of contexts they follow. A scoring task maps these files and looks up a slice of text at a
time, in sorted order. Neither counts nor arrays pass through the driver, which keeps a few totals.

Words are lower-cased for A-Z. Every text is followed by one end token, which counts as a token. Defined results: null
and empty texts are their end token alone; rows without doc_id are trained on; with no training rows, every token has
the same probability; repeated rows are counted and get equal scores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.storage import place
from segmenta.llm.wordhash import hashed_words, mix
from segmenta.session import new_output_dir

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
#: Bigrams that a counting task holds before it emits them.
HELD = 2_000_000
#: A bigram's hash keeps this many leading bits of its context's, so that ranges of one hold the other.
_CONTEXT_BITS = np.uint64(24)

#: Ends the names of files with a count that takes more than 32 bits.
WIDE = "-wide"

_BLOCKS = "shard int, first binary, second binary, number binary"


@dataclass
class Model:
    """Where the arrays are, and the totals that turn counts into probabilities."""

    folder: str
    shards: int
    tokens: int = 0
    words: int = 0
    bigrams: int = 0
    discounts: tuple[float, ...] = (0.0, 0.5, 1.0, 1.5)
    word_discounts: tuple[float, ...] = (0.0, 0.5, 1.0, 1.5)
    word_mass: float = 0.0


def _bigram(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    rest = np.uint64(64) - _CONTEXT_BITS
    return (context >> rest << rest) | (mix(context * np.uint64(0x9E3779B97F4A7C15) + word) >> _CONTEXT_BITS)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> (np.uint64(64) - _CONTEXT_BITS)) * np.uint64(shards)) >> _CONTEXT_BITS


def _pairs(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts and tokens of a slice of documents, with the bounds of each document's tokens."""
    documents = len(words.bounds) - 1
    token = np.insert(words.hashes, words.bounds[1:], END)
    bounds = words.bounds + np.arange(documents + 1)
    context = np.concatenate(([START], token[:-1]))
    context[bounds[:-1]] = START
    return context, token, bounds


def _blocks(keys: np.ndarray, shards: int, *columns: np.ndarray) -> pa.RecordBatch:
    """A row of packed arrays for each range of the ascending keys."""
    shard = _shard(keys, shards)
    some, start = np.unique(shard, return_index=True)
    end = np.append(start[1:], len(keys))
    packed = [pa.array([c[a:b].tobytes() for a, b in zip(start, end)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *packed], names=["shard", "first", "second", "number"])


def _add(keys: np.ndarray, *numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys, where each is first, and the sums of the numbers that belong to it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    start = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(keys)])
    return ordered[start], order[start], [np.add.reduceat(n[order].astype(np.int64), start) if len(start) else n.astype(np.int64) for n in numbers]


def _counter(shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def done() -> pa.RecordBatch:
            context, token = (np.concatenate(x) for x in zip(*held))
            keys, at, (number,) = _add(_bigram(context, token), np.ones(len(token), np.uint8))
            return _blocks(keys, shards, context[at], token[at], number.astype(np.uint32))

        for batch in batches:
            for words in hashed_words(batch["text"], lower=True):
                context, token, _ = _pairs(words)
                held.append((context, token))
                size += len(token)
                if size >= HELD:
                    yield done()
                    held, size = [], 0
        if held:
            yield done()

    return count


def _write(folder: str, name: str, keys: np.ndarray, *numbers: np.ndarray) -> None:
    """Write under another name first: a task that runs twice leaves one whole file."""
    store, path = place(folder)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    kind = np.uint32 if max((int(n.max(initial=0)) for n in numbers), default=0) < 1 << 32 else np.uint64
    with store.open_output_stream(part) as out:
        out.write(keys.tobytes())
        for n in numbers:
            out.write(n.astype(kind).tobytes())
    store.move(part, f"{path}/{name}" + (WIDE if kind is np.uint64 else ""))


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The arrays of each shard, put together; rows come sorted by shard."""
    current, held = None, []
    kinds = (np.uint64, None, np.uint32)

    def joined() -> list[np.ndarray]:
        return [np.concatenate([np.frombuffer(x[k], kinds[k] or (np.uint64 if len(x[k]) == len(x[0]) else np.uint32)) for x in held]) for k in range(3)]

    for batch in batches:
        for shard, *arrays in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if shard != current:
                if held:
                    yield current, joined()
                current, held = shard, []
            held.append(arrays)
    if held:
        yield current, joined()


def _of_counts(numbers: np.ndarray) -> np.ndarray:
    """How many numbers are 1, 2, 3 and 4; how many there are; their sum."""
    return np.array([*np.bincount(np.minimum(numbers, 5), minlength=6)[1:5], len(numbers), numbers.sum()], np.int64)


def _bigram_merger(folder: str, shards: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (context, token, number) in _by_shard(batches):
            keys, at, (number,) = _add(_bigram(context, token), number)
            _write(folder, f"bigrams-{shard}", keys, number)
            contexts, _, sums = _add(context[at], number, number == 1, number == 2, number > 2)
            _write(folder, f"contexts-{shard}", contexts, *sums)
            words, _, (before, total) = _add(token[at], np.ones(len(at), np.uint8), number)
            yield _blocks(words, shards, words, total.astype(np.uint64), before.astype(np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array([-1 - shard], pa.int32()), *(pa.array([x], pa.binary()) for x in (_of_counts(number).tobytes(), b"", b""))],
                                             names=["shard", "first", "second", "number"])

    return merge


def _word_merger(folder: str):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(kind: str, totals: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([totals.tolist()], pa.list_(pa.int64()))], names=["kind", "totals"])

        for shard, (words, total, before) in _by_shard(batches):
            if shard < 0:
                yield row("bigrams", words.view(np.int64))
                continue
            keys, _, (before, total) = _add(words, before, total)
            _write(folder, f"words-{shard}", keys, before, total)
            yield row("words", _of_counts(before))

    return merge


def _discounts(n: np.ndarray) -> tuple[float, ...]:
    """For counts 0, 1, 2 and more, from how many things were counted once to four times."""
    if (n[:4] <= 0).any():
        return (0.0, 0.5, 1.0, 1.5)
    y = n[0] / (n[0] + 2 * n[1])
    return (0.0, *(float(min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1]))) for k in (1, 2, 3)))


def train(docs: DataFrame, folder: str | None = None) -> Model:
    """Count the texts of docs and write the model to a folder that all executors share."""
    spark = docs.sparkSession
    folder = folder or new_output_dir(spark, "bigram-model")
    store, path = place(folder)
    store.create_dir(path, recursive=True)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = docs.select("text").mapInArrow(_counter(shards), _BLOCKS)
    merged = (counted.repartition(shards, "shard").sortWithinPartitions("shard")
              .mapInArrow(_bigram_merger(folder, shards), _BLOCKS))
    totals = (merged.repartition(shards, "shard").sortWithinPartitions("shard")
              .mapInArrow(_word_merger(folder), "kind string, totals array<bigint>")
              .groupBy("kind").agg(*[F.sum(F.col("totals")[i]).alias(str(i)) for i in range(6)]).collect())
    found = {r["kind"]: np.array(r[1:], np.int64) for r in totals}
    if "words" not in found:
        return Model(folder, shards)
    pairs, words = found["bigrams"], found["words"]
    less = _discounts(words)
    mass = less[1] * words[0] + less[2] * words[1] + less[3] * (words[4] - words[0] - words[1])
    return Model(folder, shards, int(pairs[5]), int(words[4]), int(pairs[4]), _discounts(pairs), less, float(mass / pairs[4]))


class Arrays:
    """The sorted arrays of one kind, mapped from their files."""

    def __init__(self, model: Model, kind: str, numbers: int):
        self.shards, self.numbers, self.parts = model.shards, numbers, []
        store, path = place(model.folder)
        there = {x.base_name: x for x in store.get_file_info(fs.FileSelector(path))}
        for shard in range(model.shards):
            info = there.get(f"{kind}-{shard}")
            count = np.dtype(np.uint32 if info else np.uint64)
            info = info or there.get(f"{kind}-{shard}{WIDE}")
            n = info.size // (8 + count.itemsize * numbers) if info else 0
            if not n:
                self.parts.append(None)
                continue
            if isinstance(store, fs.LocalFileSystem):
                data = np.memmap(info.path, np.uint8, "r")
            else:
                data = np.frombuffer(store.open_input_file(info.path).readall(), np.uint8)
            self.parts.append((data[: 8 * n].view(np.uint64), data[8 * n :].view(count).reshape(numbers, n)))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of each key, a column a key; 0 for keys that are not there."""
        distinct, back = np.unique(keys, return_inverse=True)
        out = np.zeros((self.numbers, len(distinct)), np.int64)
        edges = np.searchsorted(_shard(distinct, self.shards), np.arange(self.shards + 1))
        for part, a, b in zip(self.parts, edges[:-1], edges[1:]):
            if part is not None and a < b:
                at = np.minimum(np.searchsorted(part[0], distinct[a:b]), len(part[0]) - 1)
                out[:, a:b] = np.where(part[0][at] == distinct[a:b], part[1][:, at], 0)
        return out[:, back]


class Scorer:
    def __init__(self, model: Model):
        self.model = model
        self.bigrams, self.contexts, self.words = (Arrays(model, k, n) for k, n in (("bigrams", 1), ("contexts", 4), ("words", 2)))

    def tokens(self, context: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability after its context, and its count in training."""
        m = self.model
        less, word_less = np.array(m.discounts), np.array(m.word_discounts)
        before, count = self.words.look_up(token)
        low = np.full(len(token), 1 / (m.words + 1))  # one share is for all unknown words
        if m.bigrams:
            low = (before - word_less[np.minimum(before, 3)]) / m.bigrams + m.word_mass * low
        total, once, twice, more = self.contexts.look_up(context)
        pair = self.bigrams.look_up(_bigram(context, token))[0]
        high = pair - less[np.minimum(pair, 3)] + (less[1] * once + less[2] * twice + less[3] * more) * low
        return np.where(total > 0, high / np.maximum(total, 1), low), count

    def documents(self, texts: pa.Array) -> pa.StructArray:
        m, out = self.model, []
        for words in hashed_words(texts, lower=True):
            context, token, bounds = _pairs(words)
            p, count = self.tokens(context, token)
            base = np.log10((count + 0.5) / (m.tokens + 0.5 * (m.words + 1)))
            out.append([np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(p)))])
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_tokens", "n_known", "base_score", "score"])


def log_probability(model: Model, text: Column) -> Column:
    """n_tokens, n_known (seen in training), base_score (smoothed word counts alone) and score, in log10."""

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for texts in batches:
            yield scorer.documents(texts)

    scored.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scored, "n_tokens bigint, n_known bigint, base_score double, score double").asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that a model isn't trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_held_out(docs: DataFrame) -> DataFrame:
    """Train on four fifths of the documents and score all; the model's files are removed when the scores are stored."""
    model = train(docs.where(~held_out(F.col("doc_id"))))
    scores = (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), log_probability(model, F.col("text")).alias("s"))
              .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")
              .checkpoint())
    store, path = place(model.folder)
    store.delete_dir(path)
    return scores
