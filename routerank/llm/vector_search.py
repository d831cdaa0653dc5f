"""Exact top-k search by inner product, with a KD-tree per shard of the vectors.

Trees split at the median of the widest dimension and keep tight bounding boxes. A query visits
boxes best first, by the highest score that a box allows, and stops when no box can beat its k-th
score. The k-th scores found in a query's first shard are passed on to its search of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routerank.llm.tables import write_table
from routerank.sources.tables import read_table

SCALE = 256
TOP = 5
QUERY_STEP = 50
SHARD_ROWS = 16384
QUERIES_AT_ONCE = 2048
LEAF_ROWS = 256
_HITS = "query_id long, vec_id long, score long"


class KdTree:
    """Vectors of whole numbers, searched by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.leaves: list[np.ndarray] = []
        waiting = [np.arange(len(ids))]
        while waiting:
            rows = waiting.pop()
            part = vectors[rows]
            spread = part.max(axis=0) - part.min(axis=0)
            if len(rows) <= LEAF_ROWS or not spread.any():
                self.leaves.append(rows)
                continue
            order = np.argpartition(part[:, spread.argmax()], len(rows) // 2)
            waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.low = np.array([vectors[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([vectors[rows].max(axis=0) for rows in self.leaves])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each leaf's box allows for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def top(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, at_least: float):
        """Ids and scores of the ``k`` best vectors but the query's own, ties to smaller ids.

        Vectors that score below ``at_least`` may be left out.
        """
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for leaf in np.argsort(-bounds, kind="stable"):
            if bounds[leaf] < at_least:
                break
            rows = self.leaves[leaf]
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.vectors[rows] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                at_least = max(at_least, scores[-1])
        return ids, scores


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, v``: every component as ``floor(scale * x)``.

    Rows without an id or vector, and vectors with NULL or non-finite components, are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda e: F.floor(e.cast("double") * scale).cast("long")).alias("v"),
    )


def _search(pairs: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """Search each (shard, queries) cell; ``pairs`` has ``shard, part, query_id, v, at_least``."""

    def run(_, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, same in vectors.groupby(vectors["v"].str.len()):
            asked = queries[queries["v"].str.len() == width]
            if asked.empty or not width:
                continue
            tree = KdTree(same["vec_id"].to_numpy(), np.stack(same["v"].to_numpy()))
            values = np.stack(asked["v"].to_numpy())
            for query_id, query, bounds, at_least in zip(
                asked["query_id"], values, tree.bounds(values), asked["at_least"]
            ):
                ids, scores = tree.top(query_id, query, bounds, k, at_least)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    cells = pairs.select("shard", "part").distinct().toDF("shard", "part")
    held = shards.join(cells, "shard")
    return pairs.groupBy("shard", "part").cogroup(held.groupBy("shard", "part")).applyInPandas(run, _HITS)


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best among all other vectors.

    ``vectors`` has ``vec_id, v``. Only vectors of a query's own length are compared with it. Rows
    that repeat an id count each; those with the query's id never do. Shards and blocks of queries
    are bounded, so memory doesn't grow with the table.
    """
    rows = vectors.count()
    shards = max(1, -(-rows // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    held = write_table(vectors.withColumn("shard", shard), "vectors")
    parts = max(1, -(-held.where(is_query).count() // QUERIES_AT_ONCE))
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")
    queries = held.where(is_query).select(F.col("vec_id").alias("query_id"), "v", part.alias("part"))
    queries = write_table(queries.dropDuplicates(["query_id"]), "queries")
    lowest = F.lit(float("-inf")).alias("at_least")
    home = F.pmod("part", F.lit(shards)).cast("int")
    first = write_table(_search(queries.select(home.alias("shard"), "part", "query_id", "v", lowest), held, k), "hits")
    found = first
    if shards > 1:
        kth = first.groupBy("query_id").agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("_kth")
        )
        others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array(home))
        asked = queries.join(kth, "query_id", "left").select(
            F.explode(others).alias("shard"), "part", "query_id", "v",
            F.coalesce("_kth", F.lit(float("-inf"))).alias("at_least"),
        )
        found = first.union(_search(asked, held, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every vector whose id is divisible by 50."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_by_inner_product(vectors, F.col("vec_id") % QUERY_STEP == 0)
