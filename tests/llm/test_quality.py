from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from runscope.llm import quality, queries
from runscope.llm.text import text_bytes
from tests.llm.rows import ODD_TEXTS, documents, words


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = queries.quality_scores(spark, folder).toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas().dropna()
    assert len(scored) == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = scored[scored.held_out].merge(labels, on="doc_id")
    good, bad = held[held.quality == 1], held[held.quality == 0]
    assert good.predicted.mean() >= 0.97 and bad.predicted.mean() <= 0.15
    assert scored.score.between(0, 1).all()


def test_chunks_overlap_and_cover_every_byte():
    for size in (0, 1, 255, 256, 257, 480, 481, 5000):
        starts, per = quality.chunk_starts(np.array([size]))
        assert per[0] == len(starts) and starts[0] == 0
        assert starts[-1] + quality.CHUNK >= size and (len(starts) == 1 or starts[-1] + quality.CHUNK - quality.STEP < size)


def test_gradients_follow_the_loss():
    rng = np.random.default_rng(2)
    net = quality.ByteConvNet.new()
    net.weights[:] = rng.normal(0, 1, len(net.weights))
    per, labels = np.array([3, 1, 2]), np.array([1.0, 0.0, 1.0], np.float32)
    rows = rng.integers(0, 256, (6, quality.CHUNK), np.uint8)

    def loss() -> float:
        p = 1 / (1 + np.exp(-(net._combined(net.responses(rows)[0], per) @ net.weights + net.intercept).astype(float)))
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    for value, gradient in zip((net.filters, net.bias, net.weights, net.intercept), net.gradients(rows, per, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = value[at]
        value[at] = old + 1e-3
        up = loss()
        value[at] = old - 1e-3
        down = loss()
        value[at] = old
        assert abs((up - down) / 2e-3 - gradient[at]) < 0.05 * abs(gradient[at]) + 1e-3


def test_odd_texts_and_no_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, none)
    assert [r[0] for r in docs.select(quality.quality_score(model, F.col("text"))).collect()] == [0.5] * len(ODD_TEXTS)
    model.weights[:] = 1
    alone = [model.probabilities(*text_bytes(pa.array([t or ""])))[0] for t in [*ODD_TEXTS, words(1, 3000)]]
    together = model.probabilities(*text_bytes(pa.array([*ODD_TEXTS, words(1, 3000)])))
    assert np.allclose(alone, together, atol=1e-6)
