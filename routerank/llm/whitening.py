"""Whiten embeddings: project them on their main components, each scaled to variance one.

Entries become whole numbers first, so that sums are exact. The mean and covariance are those of the
distinct vectors, so copies carry no weight. Spark sums them over all vectors; only the covariance,
one number per pair of dimensions, goes to the driver, where ``feast`` finds its components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.llm.feast import largest_eigenpairs
from routerank.llm.tables import write_table
from routerank.sources.tables import read_table

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
LARGEST = 1 << 24
LEAST_SHARE = 1e-12
_DEVIATION = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """What was fitted: ``basis`` has one component a column, scaled to variance one."""

    n: int
    sums: np.ndarray
    basis: np.ndarray
    explained: list[float]
    identity_error: float


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x``: every entry ``c`` as ``floor(64 * c) + 1000000``.

    Left out are NULL and empty vectors, those with an entry that is NULL, not finite or beyond 2^24
    in size, and those that aren't as long as most are (of equally frequent lengths, the largest).
    """
    vector = F.col("embedding")
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    rows = embeddings.where(vector.isNotNull() & (F.size(vector) > 0) & usable)
    lengths = rows.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)
    return rows.where(F.size(vector) == (usual["length"] if usual else 0)).select("vec_id", whole.alias("x"))


def _centred(batch: pa.RecordBatch, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, one vector a line: exact, and without the offset."""
    return n * batch["x"].flatten().to_numpy().reshape(-1, len(sums)) - sums


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' projections on ``basis``, with divisor ``n``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            part = _centred(batch, n, sums) / n @ basis
            total += part.T @ part
        yield pa.RecordBatch.from_pydict({"line": np.arange(len(total)), "part": list(total)})

    def merge(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"][:1], "part": [np.sum(np.stack(lines["part"]), axis=0)]})

    schema = "line long, part array<double>"
    lines = vectors.mapInArrow(add_up, schema).groupBy("line").applyInPandas(merge, schema).collect()
    return np.array([row["part"] for row in sorted(lines)]).reshape(basis.shape[1], -1) / n


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the distinct vectors ``x``; None if there are none.

    Components whose variance is nothing but rounding are left out, so equal vectors have none.
    """
    distinct = write_table(vectors.select("x").distinct(), "distinct_vectors")
    n = distinct.count()
    if not n:
        return None
    entries = distinct.select(F.posexplode("x").alias("dimension", "entry"))
    sums = np.array([row[1] for row in sorted(entries.groupBy("dimension").agg(F.sum("entry")).collect())])
    covariance = _covariance(distinct, n, sums, np.eye(len(sums)))
    values, found = largest_eigenpairs(covariance, components, LEAST_SHARE)
    basis = found / np.sqrt(values)
    error = 0.0
    if len(values):
        error = float(np.abs(_covariance(distinct, n, sums, basis) - np.eye(len(values))).max())
    return Whitening(n, sums, basis, (values / np.trace(covariance)).tolist() if len(values) else [], error)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every row: the exact squared distance from the mean, times
    the square of ``n``, and the whitened vector."""
    vec_id = vectors.schema["vec_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _centred(batch, fit.n, fit.sums)
            whole = centred
            if centred.size and np.abs(centred).max() >= (2**63 / len(fit.sums)) ** 0.5:
                whole = centred.astype(object)  # beyond 64 bits Python's numbers stay exact
            deviation = pa.array((whole * whole).sum(axis=1).tolist(), _DEVIATION)
            whitened = pa.array(list(centred / fit.n @ fit.basis), pa.list_(pa.float64()))
            yield pa.record_batch([batch["vec_id"], deviation, whitened], ["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(run, f"vec_id {vec_id.dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 16 whitened components of every vector in ``embeddings``, one row each.

    ``deviation`` is NULL where it exceeds 64 bits.
    """
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    fit = fit_whitening(vectors)
    explained = fit.explained if fit else []
    fit = fit or Whitening(1, np.zeros(1, np.int64), np.empty((1, 0)), [], 0.0)
    return (
        whiten(vectors, fit)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"), "whitened",
            F.array(*map(F.lit, explained)).cast("array<double>")[F.col("place")].alias("explained"),
            F.lit(fit.identity_error).alias("identity_error"),
        )
    )
