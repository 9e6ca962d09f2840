"""Nearest neighbours when rows repeat, and when many lists are searched."""

import numpy as np
from pyspark.sql import functions as F

from macropanel.llm import neighbours


def test_each_neighbour_is_listed_once_however_often_rows_repeat(spark):
    x = np.random.default_rng(3).normal(size=(60, 8)).astype(np.float32)
    rows = [(i, [float(v) for v in x[i]]) for i in range(60) for _ in range(4)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, F.expr("vec_id % 20 = 0"), k=10).toPandas()
    x = x.astype(float)
    assert set(got.query_id) == {0, 20, 40}
    for query, found in got.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        assert found.sort_values("rank").vec_id.tolist() == np.argsort(-score)[:10].tolist()


def test_rounds_over_many_lists_keep_the_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours.fit_index, "__defaults__", (25, 4096, 20_000, 42))  # 40 lists
    x = np.random.default_rng(4).normal(size=(1000, 16)).astype(np.float32)
    frame = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                                  "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, F.expr("vec_id % 20 = 0"), k=20).toPandas()
    x, hits = x.astype(float), 0
    for query, found in got.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        assert len(set(found.vec_id)) == 20 and np.allclose(found.score, score[found.vec_id])
        hits += len(set(np.argsort(-score)[:20]) & set(found.vec_id))
    assert hits >= 0.9 * 50 * 20
