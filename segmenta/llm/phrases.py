"""Phrases of two to four words that belong together, mined from sorted suffixes.

Every word starts a suffix: itself and up to three words after it, within its piece of text. Counting tasks route blocks
of suffixes by their leading words, in ranges that hold about equally many. A task then sorts the suffixes of its range
with a three-way quicksort that moves on to the next word wherever the words so far are equal: the size of such a part is
the phrase's count, and parts below the least count are left unsorted. Only phrases that the end of a range cuts through
are reported in parts and added up. A frequent word, pair or passage is spread over several ranges by the words after it,
and equal suffixes of a block travel as one.

A phrase's score compares its count with those of its two parts, at its weakest cut. Phrases that mostly occur as a part
of a longer one are left out. Everything is counted for each language apart.

A-Z count as a-z. Defined results: null and empty texts have no words; a null language is `und`; repeated rows count
repeatedly; a word of any length is a word; without frequent phrases the result is empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The most words that a phrase has.
LONGEST = 4
#: Suffixes that a task holds before it sends them on, and bytes of text that it splits at a time.
HELD, SLICE_BYTES = 1_000_000, 1 << 21
#: Characters of text whose suffixes one range holds. Very large corpora have the most ranges, and larger ones.
RANGE_CHARS, MOST_RANGES = 8_000_000, 500_000
#: Suffixes that are looked at for each range to set its ends, and one in how many words of a text.
SAMPLES, SAMPLE_STEP = 30, 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK, _STOP = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _STOP

_BLOCKS = "range int, lang string, words binary, suffixes binary, numbers binary"
_COUNTS = "lang string, phrase string, size int, n bigint"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-case words of all texts, how many words each has left in its piece (itself included), and its text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    inside = np.concatenate(([False], kind == 0, [False]))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (first[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (first[1:] | ~inside[2:])) + 1
    piece = np.cumsum((kind == _STOP) | first[:-1], dtype=np.int64) if len(data) else np.zeros(0, np.int64)
    piece = piece[starts]
    left = np.searchsorted(piece, piece, "right") - np.arange(len(piece))
    lengths = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(lengths), pa.py_buffer(data[kind == 0]))
    return words, left, np.searchsorted(offsets, starts, "right") - 1


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
    """Words, words left and languages of the words, a slice of the batch at a time."""
    texts, langs = pc.fill_null(batch["text"], ""), batch["lang"]
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + SLICE_BYTES)))
        words, left, row = split_words(texts[i:j])
        yield words, left, langs[i:j].take(pa.array(row))
        i = j


class Suffixes:
    """The distinct suffixes of a block in ascending order, as ranks of words (0: none), and how often each occurs."""

    def __init__(self, held: list[tuple[pa.Array, np.ndarray, pa.Array]]):
        words, self.words = _ranked(pa.concat_arrays([h[0] for h in held]))
        langs, self.langs = _ranked(pa.concat_arrays([h[2] for h in held]))
        left = np.concatenate([h[1] for h in held])
        columns = [langs, words]
        for k in range(1, LONGEST):
            columns.append(np.where(left > k, np.concatenate((words[k:], np.zeros(min(k, len(words)), words.dtype))), 0))
        base = np.int64(len(self.words) + 1)
        high, low = (columns[0] * base + columns[1]) * base + columns[2], columns[3] * base + columns[4]
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        start = np.flatnonzero(np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))[: len(order)])
        self.columns = [c[order[start]] for c in columns]
        self.numbers = np.diff(np.append(start, len(order)))

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, i: int) -> tuple[str, ...]:
        """Language and words of a suffix; '' after its last word."""
        if i >= len(self):
            raise IndexError(i)
        lang, *words = (int(c[i]) for c in self.columns)
        return self.langs[lang - 1].as_py(), *(self.words[w - 1].as_py() if w else "" for w in words)


def _ranked(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's place among the distinct ones, from 1, and these in byte order."""
    coded = values.dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    rank = np.zeros(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(1, len(order) + 1)
    return rank[coded.indices.to_numpy()], coded.dictionary.take(order)


def _width(words: int) -> type:
    """The smallest type for the numbers of so many words and for none."""
    return np.uint16 if words < 1 << 16 else np.uint32


def _blocks(held: list, splits: list[tuple[str, ...]]) -> pa.RecordBatch:
    """A row for each range and language, with the words that its suffixes use."""
    suffixes = Suffixes(held)
    ends = np.array([bisect_left(suffixes, s) for s in splits], np.int64)
    langs = np.flatnonzero(np.diff(suffixes.columns[0], prepend=0))
    cuts = np.unique(np.concatenate((ends, langs, [0, len(suffixes)])))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        used, columns = np.unique(np.concatenate([c[a:b] for c in suffixes.columns[1:]]), return_inverse=True)
        none = int(used[0] == 0)
        words = "\n".join(suffixes.words.take(pa.array(used[none:] - 1)).to_pylist())
        columns = (columns + 1 - none).astype(_width(len(used) - none))
        rows.append((int(np.searchsorted(ends, a, "right")), suffixes.langs[int(suffixes.columns[0][a]) - 1].as_py(), words.encode(),
                     columns.tobytes(), suffixes.numbers[a:b].astype(np.uint32).tobytes()))
    kinds = (pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["range", "lang", "words", "suffixes", "numbers"])


def _router(splits: list[tuple[str, ...]], most: int):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in _slices(batch):
                if len(part[0]):
                    held.append(part)
                size += len(part[0])
                if size >= most:
                    yield _blocks(held, splits)
                    held, size = [], 0
        if held:
            yield _blocks(held, splits)

    return route


def frequent(columns: list[np.ndarray], numbers: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Leading words that occur at least so often, and how often: a three-way quicksort, one word deeper where all are equal."""
    parts = [(np.arange(len(numbers)), ())]
    while parts:
        at, words = parts.pop()
        key = columns[len(words)][at]
        pivot = key[len(key) // 2]
        for part in (at[key < pivot], at[key > pivot]):
            if numbers[part].sum() >= least:
                parts.append((part, words))
        equal = at[key == pivot]
        total = int(numbers[equal].sum())
        if pivot and total >= least:
            phrase = (*words, int(pivot))
            yield phrase, total
            if len(phrase) < len(columns):
                parts.append((equal, phrase))


def _range_counts(rows: list[tuple[pa.Buffer, ...]], edges: list[tuple[str, ...]], least: int) -> Iterator[tuple[str, int, int]]:
    """Phrase, size and count in one range and language; edges: the suffixes at which the range begins and ends."""
    parts = [pc.split_pattern(pa.array([str(w, "utf-8")], pa.large_string()), "\n").flatten() for w, _, _ in rows]
    ranks, words = _ranked(pa.concat_arrays(parts))
    columns, first = [[] for _ in range(LONGEST)], 0
    for part, (_, suffixes, _) in zip(parts, rows):
        own = np.concatenate(([0], ranks[first : first + len(part)])).astype(np.int32)
        first += len(part)
        ids = np.frombuffer(suffixes, _width(len(part))).reshape(LONGEST, -1)
        for column, i in zip(columns, ids):
            column.append(own[i])
    columns = [np.concatenate(c) for c in columns]
    numbers = np.concatenate([np.frombuffer(n, np.uint32) for _, _, n in rows]).astype(np.int64)
    yield "", 0, int(numbers.sum())
    cut = set()
    for edge in edges:
        at, phrase = np.arange(len(numbers)), ()
        for column, word in zip(columns, edge):
            rank = pc.index(words, pa.scalar(word, words.type)).as_py() + 1
            if not word or not rank:
                break
            at, phrase = at[column[at] == rank], (*phrase, rank)
            if phrase not in cut and len(at):
                cut.add(phrase)
                yield " ".join(edge[: len(phrase)]), len(phrase), int(numbers[at].sum())
    for phrase, n in frequent(columns, numbers, least):
        if phrase not in cut:
            yield " ".join(words[i - 1].as_py() for i in phrase), len(phrase), n


def _counter(splits: list[tuple[str, ...]], least: int):
    def counted(key: tuple[int, str], rows: list) -> pa.RecordBatch:
        number, lang = key
        edges = [s[1:] for s in splits[max(0, number - 1) : number + 1] if s[0] == lang]
        phrases, sizes, numbers = zip(*_range_counts(rows, edges, least))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(sizes), pa.string()), pa.array(phrases, pa.string()), pa.array(sizes, pa.int32()),
                                           pa.array(numbers, pa.int64())], names=["lang", "phrase", "size", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                number, lang = batch["range"][i].as_py(), batch["lang"][i].as_py()
                row = tuple(batch[c][i].as_buffer() for c in ("words", "suffixes", "numbers"))  # no copy
                if (number, lang) != current:
                    if held:
                        yield counted(current, held)
                    current, held = (number, lang), []
                held.append(row)
        if held:
            yield counted(current, held)

    return count


def _sampler(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            if len(part[0]):
                suffixes = Suffixes([part])
                rows = [list(suffixes[i]) for i in range(SAMPLE_STEP // 2, len(suffixes), SAMPLE_STEP)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string()))], names=["suffix"])


def _ranges(texts: DataFrame, range_chars: int) -> list[tuple[str, ...]]:
    """The suffixes at which a new range begins. They decide which task counts a phrase, not what it counts."""
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = min(MOST_RANGES, chars // range_chars + 1)
    if ranges == 1:
        return []
    share = ranges * SAMPLES * SAMPLE_STEP * 6 / chars  # a word takes about six characters
    found = sorted(tuple(r.suffix) for r in texts.sample(min(1.0, share), seed=1).mapInArrow(_sampler, "suffix array<string>").toLocalIterator())
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []


def count_phrases(docs: DataFrame, least: int = 30, range_chars: int = RANGE_CHARS, held: int = HELD) -> DataFrame:
    """lang, phrase, size and n of all phrases of one to four words that occur at least so often; size 0: all words of lang."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    splits = _ranges(texts, range_chars)
    routed = texts.mapInArrow(_router(splits, held), _BLOCKS).repartition(len(splits) + 1, "range").sortWithinPartitions("range", "lang")
    return (routed.mapInArrow(_counter(splits, least), _COUNTS)
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(f"n >= {least} or size = 0"))


def _best(scored: DataFrame, most: int) -> DataFrame:
    """The first rows of each language, ranked; in rounds over ever fewer groups, so that no task ranks all phrases."""
    groups = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    while groups > 1:
        scored = (scored.withColumn("g", F.pmod(F.xxhash64("phrase"), F.lit(groups)))
                  .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "g").orderBy(*order))).where(f"rank <= {most}"))
        groups //= 16
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(f"rank <= {most}")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, inside: int = 80, **sizes: int) -> DataFrame:
    """Each language's phrases with the highest scores: lang, rank, phrase, a (its count), l and r (its parts'), n and score.

    The score is 2,000,000 * a / (l + r), floored. A phrase is left out if a longer one holds `inside` percent of it.
    """
    counts = count_phrases(docs, least, **sizes).checkpoint()
    phrases = counts.where("size > 1")
    part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("m"))
    cuts = (phrases.select("lang", "phrase", "size", "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
            .join(part.withColumnsRenamed({"part": "first", "m": "l"}), ["lang", "first"])
            .join(part.withColumnsRenamed({"part": "rest", "m": "r"}), ["lang", "rest"])
            .withColumn("score", F.expr("cast(n as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")))
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("n").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # what a longer phrase holds, the phrase between the two holds at least as often: one word more is enough
    held = (phrases.where("size > 2").select("lang", F.explode(F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))"))
                                             .alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    scored = (weakest.join(held, ["lang", "phrase"], "left")
              .where(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {inside}")
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    totals = counts.where("size = 0").select("lang", "n")
    return _best(scored, most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
