from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from runscope.llm import hard_negatives as hn


def plain(rows, every=100, positives=5, negatives=5, low=80, high=100):
    whole = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, ca in whole:
        if a % every:
            continue
        scored = sorted((-sum(map(int.__mul__, va, v)), i, c) for i, v, c in whole if i != a and len(v) == len(va))
        for p, i, _ in [x for x in scored if x[2] == ca][:positives]:
            near = [x for x in scored if x[2] != ca and low * -p <= 100 * -x[0] <= high * -p][:negatives]
            out += [(a, i, r + 1, n, -p, -s) for r, (s, n, _) in enumerate(near)]
    return sorted(out)


def mined(spark, rows, every=100, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("clash")).withColumn("v", F.lit(1))
    return sorted(tuple(r) for r in hn.hard_negatives(vectors, F.col("vec_id") % every == 0, **options).collect())


@pytest.mark.parametrize("options", [{}, {"positives": 2, "negatives": 3, "low": 50, "high": 95}])
def test_equals_comparing_all_pairs(spark, monkeypatch, options):
    monkeypatch.setattr(hn, "BUCKET", 60)
    monkeypatch.setattr(hn, "BLOCK", 7)
    rng = np.random.default_rng(4)
    v = rng.normal(size=(6, 8))[rng.integers(0, 6, 900)] + rng.normal(0, 0.4, (900, 8))
    v[100:400] = v[100]
    rows = [(k, [float(np.float32(x)) for x in row], 3 if k % 3 else int(rng.integers(0, 6))) for k, row in enumerate(v)]
    found = mined(spark, rows, 20, **options)
    assert found and found == plain(rows, 20, **options)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0], 1), (1, [0.0, 0.0], 1), (2, None, 1), (3, [1.0, None], 2), (4, [nan, 1.0], 2), (5, [inf, 1.0], 1), (6, [1.0, 1.5], 1), (7, [1.0, 1.5], None), (8, [1.0, 1.4], 2), (9, [1.0, 1.4], 3)]
    rows += [(100, [-1.0, -3.0], 1), (10, [1.0], 1), (200, [1.0], 1), (11, [1.0], 2), (12, [], 1), (300, [], 1), (13, [], 2), (None, [1.0, 1.0], 1), (400, [3e6, 3e6], 5), (14, [3e6, 3e6], 5), (15, [3e6, 2.9e6], 6)]
    assert mined(spark, rows) == plain(rows)
    assert mined(spark, []) == []
    with pytest.raises(ValueError):
        mined(spark, rows, high=101)


def test_whole_table(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    assert mined(spark, rows) == plain(rows)
