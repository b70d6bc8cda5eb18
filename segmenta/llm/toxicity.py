"""Toxicity severity of documents by cumulative-link ordinal regression on the words they contain.

One weight per word is shared by all grades; each step from one grade to the next has its own threshold:
P(grade >= k) = sigmoid(sum of weights - threshold k). The expected severity is the sum of these over k.

Defined results: null and empty texts have severity 0 and are never toxic; repeated rows get equal scores; without
labelled rows, or with one grade only, nothing is toxic; other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from segmenta.llm.wordhash import ngrams

#: Labelled documents that a fit reads at most, chosen by a hash of their id.
MAX_LABELLED = 16_000
#: Documents of the sample a word must occur in to get a weight.
MIN_DOCUMENTS = 5

#: Near copies share this part of their runs of so many words, as estimated from so many minimum hashes.
COPIED, SHINGLE, HASHES = 0.5, 5, 64

_RANDOM = np.random.Generator(np.random.PCG64(11))
_TURN = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64)
_FACTOR = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERM = re.compile(r"\w+")


@dataclass
class SeverityModel:
    """Weights of the words that matter, and the rising thresholds between grades."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=list)

    def score(self, terms: set[str]) -> tuple[float, float]:
        """The expected severity and the probability of any toxicity."""
        if not self.thresholds or not terms:
            return 0.0, 0.0
        total = sum(sorted(self.weights[t] for t in self.weights.keys() & terms))
        above = [1 / (1 + np.exp(min(500.0, max(-500.0, t - total)))) for t in self.thresholds]
        return float(sum(above)), float(above[0])


def terms_of(text: str | None) -> set[str]:
    return set(_TERM.findall((text or "").lower()))


def signature(text: str | None) -> np.ndarray:
    """Minimum hashes of the runs of five words in a text; a shorter text is one run."""
    words = _TERM.findall((text or "").lower())
    if not words:
        return np.zeros(HASHES, np.uint32)
    runs = np.unique(ngrams(np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64), min(SHINGLE, len(words))))
    return np.array([((runs ^ t) * f).min() >> np.uint64(32) for t, f in zip(_TURN, _FACTOR)], np.uint32)


def first_of_copies(signatures: np.ndarray) -> np.ndarray:
    """Which rows are no near copy of an earlier one; rows that share two neighbouring hashes are compared."""
    keep = np.ones(len(signatures), bool)
    for pair in np.ascontiguousarray(signatures).view(np.uint64).T:
        _, first, back = np.unique(pair, return_index=True, return_inverse=True)
        later = np.flatnonzero(first[back] < np.arange(len(pair)))
        keep[later[(signatures[later] == signatures[first[back[later]]]).mean(axis=1) >= COPIED]] = False
    return keep


def grades_of(row: np.ndarray, col: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 where labels only say toxic or not.

    Toxic documents with more than the median number of words typical of toxic documents get grade 2. A word is
    typical when at least nine tenths of its documents are toxic, after half a clean document is added.
    """
    words = int(col.max(initial=-1)) + 1
    bad = np.bincount(col, toxic[row], words)
    typical = bad >= 9 * (np.bincount(col, 1 - toxic[row], words) + 0.5)
    found = np.bincount(row, typical[col], len(toxic))
    some = found[(toxic > 0) & (found > 0)]
    return np.where(toxic > 0, np.where(found > (np.median(some) if len(some) else 0), 2, 1), 0)


def fit_ordinal(row: np.ndarray, col: np.ndarray, words: list[str], grades: np.ndarray, penalty: float = 0.04,
                steps: int = 500) -> SeverityModel:
    """Fit shared weights and ordered thresholds by proximal gradient steps; the penalty leaves few words a weight.

    The penalty is divided by the root of the number of documents, as chance differences between words shrink with it.
    row, col: document and word of each distinct word in each document.
    """
    k, n = int(grades.max(initial=0)), len(grades)
    if not k or not len(col) or not (grades == 0).any():
        return SeverityModel()
    penalty /= np.sqrt(n)
    weights = np.zeros(len(words))
    thresholds = np.array([np.log((grades < g).sum() + 1) - np.log((grades >= g).sum() + 1) for g in range(1, k + 1)])
    seen, seen_t = np.full(len(weights), 1e-8), np.full(k, 1e-8)
    for _ in range(steps):
        total = np.bincount(row, weights[col], n)
        above = np.ones((n, k + 2))
        above[:, 1 : k + 1] = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -50, 50)))
        above[:, k + 1] = 0
        upper, lower = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        p = np.maximum(upper - lower, 1e-9)
        slope = -np.bincount(col, (1 - upper - lower)[row], len(weights)) / n
        slope_t = np.bincount(grades, upper * (1 - upper) / p, k + 2) - np.bincount(grades + 1, lower * (1 - lower) / p, k + 2)
        slope_t = slope_t[1 : k + 1] / n
        seen += slope**2
        seen_t += slope_t**2
        rate = 0.5 / np.sqrt(seen)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        thresholds = np.maximum.accumulate(thresholds - 0.5 / np.sqrt(seen_t) * slope_t) + np.arange(k) * 1e-6
    return SeverityModel({words[i]: float(weights[i]) for i in np.flatnonzero(weights)}, thresholds.tolist())


@F.arrow_udf(StructType().add("terms", ArrayType(StringType())).add("signature", BinaryType()))
def _terms(texts: pa.Array) -> pa.Array:
    """Distinct words of each text, and its signature."""
    rows = texts.to_pylist()
    return pa.StructArray.from_arrays([pa.array([sorted(terms_of(t)) for t in rows], pa.list_(pa.string())),
                                       pa.array([signature(t).tobytes() for t in rows], pa.binary())], names=["terms", "signature"])


def _encoded(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Labels, signatures and numbers of words by doc_id, word codes of all documents one after another, and the words."""
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    length = pc.list_value_length(table["terms"]).to_numpy()
    coded = pc.list_flatten(table["terms"]).dictionary_encode().combine_chunks()
    codes, end = coded.indices.to_numpy(), np.cumsum(length)
    codes = np.concatenate([codes[:0], *(codes[end[i] - length[i] : end[i]] for i in order)])
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
    return table["toxic"].to_numpy()[order], signatures[order], length[order], codes, coded.dictionary


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all rows, as words with weights and, without a word, the thresholds in order."""
    if not (rows := list(batches)):
        return
    toxic, signatures, length, col, words = _encoded(pa.Table.from_batches(rows))
    keep = first_of_copies(signatures) & (length > 0)
    col, length, toxic = col[np.repeat(keep, length)], length[keep], toxic[keep]
    often = np.bincount(col, minlength=len(words)) >= MIN_DOCUMENTS
    row = np.repeat(np.arange(len(length)), length)[often[col]]
    col = (np.cumsum(often) - 1)[col[often[col]]]
    model = fit_ordinal(row, col, words.filter(pa.array(often)).to_pylist(), grades_of(row, col, toxic))
    yield pa.RecordBatch.from_arrays([pa.array([*model.weights, *[None] * len(model.thresholds)], pa.string()),
                                      pa.array([*model.weights.values(), *model.thresholds], pa.float64())], names=["word", "value"])


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fit on documents with a `toxic` label (0 or 1); of more than max_labelled, a hash of the id chooses.

    Of near copies the first is learned from, as the others would pass for further evidence. One task fits the bounded
    sample; only words with a weight reach the driver.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    # at most max_labelled rows of two numbers
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", _terms("text").alias("t"))
             .select("doc_id", "toxic", "t.terms", "t.signature").repartition(1).mapInArrow(_fitted, "word string, value double").collect())
    return SeverityModel({r.word: r.value for r in found if r.word is not None}, sorted(r.value for r in found if r.word is None))


def severity(model: SeverityModel, text: Column) -> Column:
    """A struct of the expected severity and the probability that the text is toxic at all."""

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.score(terms_of(t)) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.float64()) for i in (0, 1)],
                                             names=["expected", "any"])

    scored.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scored, "expected double, any double").asNondeterministic()(text)


def score_toxicity(docs: DataFrame, model: SeverityModel, threshold: float = 0.5) -> DataFrame:
    """Every row as `row`, with `severity`, `p_toxic` and `toxic` (the probability reaches the threshold)."""
    return (docs.select(F.struct("*").alias("row"), severity(model, F.col("text")).alias("s"))
            .select("row", F.col("s.expected").alias("severity"), F.col("s.any").alias("p_toxic"),
                    (F.col("s.any") >= threshold).alias("toxic")))
