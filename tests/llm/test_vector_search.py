import random

import numpy as np
from pyspark.sql import functions as F

from routerank.llm import vector_search


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 4)
    rng = random.Random(4)
    vectors = {i: [rng.gauss(0, 0.3) for _ in range(8)] for i in range(500)}
    vectors |= {i: vectors[3] for i in range(500, 700)}  # many ties
    rows = [*vectors.items(), (701, None), (702, [None] * 8), (703, [float("nan")] * 8), (704, [float("inf")] * 8)]
    df = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {}
    for r in vector_search.top_by_inner_product(df, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    ids = np.array(list(vectors))
    whole = np.floor(np.array(list(vectors.values()), np.float32).astype(float) * 256).astype(int)
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        best = sorted((-s, i) for i, s in zip(ids.tolist(), scores.tolist()) if i != query)[:5]
        assert found[query] == {n + 1: (i, -s) for n, (s, i) in enumerate(best)}
    assert vector_search.top_by_inner_product(df.limit(0), F.lit(True)).count() == 0
