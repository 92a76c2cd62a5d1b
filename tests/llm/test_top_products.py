from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from runscope.llm import top_products as tp


def plain_top(rows, k=5, every=50):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in whole.items():
        if q % every == 0:
            scores = sorted((-sum(map(int.__mul__, a, b)), i) for i, b in whole.items() if i != q and len(a) == len(b))[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    return sorted(out)


def found(spark, rows, every=50):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("v", F.lit("clash")).withColumn("length", F.lit(1))
    return sorted(tuple(r) for r in tp.top_products(vectors, F.col("id") % every == 0).collect())


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_equals_comparing_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(tp, "BUCKET", 150)
    monkeypatch.setattr(tp, "BLOCK", 7)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 8))
    v = centers[rng.integers(0, 12, 1500)] + rng.normal(0, 0.2, (1500, 8))
    v = v / np.linalg.norm(v, axis=1, keepdims=True) * np.exp(rng.normal(0, spread, (1500, 1)))
    v[100:140] = v[100]
    rows = [(k, [float(np.float32(x)) for x in row]) for k, row in enumerate(v)]
    assert found(spark, rows) == plain_top(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [0.0, 0.0]), (50, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (100, [-1.0, -3.0]), (6, [1.0]), (150, [1.0]), (7, []), (None, [1.0, 1.0]), (200, [-0.001, 1e7])]
    assert found(spark, rows) == plain_top(rows)
    assert found(spark, []) == []


def test_whole_table(spark, sf01):
    from runscope.llm import queries

    table = spark.read.parquet(f"{sf01}/embeddings.parquet").toPandas()
    expected = plain_top([(int(i), list(map(float, v))) for i, v in zip(table.vec_id, table.embedding)])
    assert sorted(tuple(r) for r in queries.nearest_vectors(spark, sf01).collect()) == expected
