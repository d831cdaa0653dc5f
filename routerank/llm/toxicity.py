"""Toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each coordinate has its own learning rate, and the L1 term keeps most weights at exactly zero, so
the model is a short list of (feature, weight) pairs that fits in a broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.llm.tables import write_table
from routerank.llm.worker_memory import keep
from routerank.sources.tables import read_table

FEATURE_BITS = 22
FOLDS = 5
# At most this many labelled documents of each class are learned from.
MAX_TRAINING_ROWS = 8000
# A word also counts by its first letters, so that its inflected forms are learned together.
STEM_LETTERS = (4, 5, 6, 7)
_LETTERS = re.compile(r"[^\W\d_]+")
_BIGRAM, _SKIPGRAM = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)
_MAX_REMEMBERED = 100_000


def _hash(word: str) -> int:
    return crc32(word.encode())


def _word_forms(words: set[str]) -> np.ndarray:
    """Hashes of words and of their stems; recurring words are looked up."""
    forms: dict[str, bytes] = keep("word forms", dict)
    if len(forms) > _MAX_REMEMBERED:
        forms.clear()
    for word in [w for w in words if w not in forms]:
        hashes = [_hash(word), *(_hash(word[:n]) for n in STEM_LETTERS if n < len(word))]
        forms[word] = b"".join([h.to_bytes(4, "little") for h in hashes])
    return np.frombuffer(b"".join(map(forms.__getitem__, words)), "<u4")


def features(text: str | None) -> np.ndarray:
    """Hashes of the different words and stems, word pairs, and pairs that skip one word.

    They cover the whole text. Words are runs of letters, lower-cased, so marks stuck to a word
    don't hide it.
    """
    words = _LETTERS.findall((text or "").lower())
    one = np.fromiter(map(_hash, words), np.uint32, len(words))
    pairs = one[:-1] * _BIGRAM + one[1:]
    skips = one[:-2] * _SKIPGRAM + one[2:]
    seen = np.concatenate([_word_forms(set(words)), pairs, skips])
    return np.unique(seen >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)


@dataclass
class Ftrl:
    """FTRL-proximal for binary features; the last coordinate is the bias."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0

    def __post_init__(self):
        self.z = np.zeros((1 << FEATURE_BITS) + 1)
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        at = np.append(at, len(self.z) - 1)
        weights = self.weights(at)
        slope = probability(weights.sum()) - label
        squares = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(squares) - np.sqrt(self.n[at])) / self.alpha * weights
        self.n[at] = squares


def probability(score: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(score, -35.0, 35.0))))


def fold(doc_id: Column) -> Column:
    """The fold of a document; fold 0 is held out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, passes: int = 3) -> np.ndarray:
    """Weights learned from documents outside fold 0: one per feature, the bias last.

    The sample holds up to ``max_rows`` labelled documents of each class, those with the smallest
    hashes, so it is the same in every run. It is learned in one task, because each step of FTRL
    builds on the one before. The bias is then set back to the classes' true shares. Documents with
    a NULL id or label, or with contradicting labels, teach nothing; without labels all weights
    are 0.
    """
    known = (
        labels.where((fold(F.col("doc_id")) != 0) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_other"))
        .where("toxic = _other AND toxic IN (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    )
    shares = {toxic: n for toxic, n in known.groupBy("toxic").count().collect()}
    picked = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        for label in (0, 1)
    ]
    sample = write_table(picked[0].union(picked[1]), "training-ids")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "toxic"]].assign(at=[features(t) for t in batch["text"]])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(a, y) for b in batches for a, y in zip(b["at"], b["toxic"])]
        model = Ftrl()
        for _ in range(passes):
            for at, label in rows:
                model.learn(at, label)
        kept = np.flatnonzero(np.abs(model.z) > model.l1)
        yield pd.DataFrame({"feature": kept, "weight": model.weights(kept)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    examples = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .mapInPandas(extract, f"doc_id {id_type}, toxic int, at array<int>")
    )
    ordered = write_table(examples, "examples").repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id", F.lit(1)), "doc_id"
    )
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    for feature, weight in ordered.mapInPandas(fit, "feature long, weight double").collect():
        weights[feature] = weight
    if all(shares.get(label) for label in (0, 1)):
        seen = {label: min(n, max_rows) for label, n in shares.items()}
        weights[-1] += np.log(shares[1] / seen[1]) - np.log(shares[0] / seen[0])
    return weights


def toxicity_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score``: the chance, from 0 to 1, that a document is toxic, from its text alone."""
    return docs.select("doc_id", toxicity_of(docs, weights).alias("score"))


def toxicity_of(docs: DataFrame, weights: np.ndarray) -> Column:
    """Each row's score, from its ``text``."""
    kept = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((kept, weights[kept].astype(np.float32)))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
        dense[shared.value[0]] = shared.value[1]
        for texts in batches:
            sums = [float(dense[features(t)].sum() + dense[-1]) for t in texts]
            yield pd.Series([probability(s) for s in sums], dtype="float64")

    return score(F.col("text"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier, trained on ``labels``, doesn't call toxic.

    Each row is judged by its own text, whatever its ``doc_id``.
    """
    return docs.where(toxicity_of(docs, train(docs, labels)) < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the rows with ``held_out`` measure the model on unseen labels."""
    docs = read_table(spark, tables_dir, "documents")
    weights = train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity_scores(docs, weights).select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
