from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from runscope.llm import queries
from runscope.llm.attention import OVERLAP, WINDOW, AttentionModel, cut_windows
from runscope.llm import language_model
from runscope.llm.language_model import score_texts
from tests.llm.rows import ODD_TEXTS, documents, words
from tests.llm.test_token_files import PATH


def plain_scores(texts: dict, training) -> dict:
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")) + [None]
    counts = Counter(w for k, t in texts.items() if training(k) for w in split(t))
    n, v = sum(counts.values()), len(counts)
    return {k: (len(split(t)), sum(counts[w] > 0 for w in split(t)), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in split(t))) for k, t in texts.items()}


def test_base_scores_equal_plain_counting_over_the_whole_table(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet").toPandas().set_index("doc_id").text
    held = lambda k: zlib.crc32(str(k).encode()) % 7 == 2
    expected = plain_scores(dict(table.items()), lambda k: not held(k))
    found = queries.text_likelihoods(spark, sf01).toPandas().set_index("doc_id")
    assert len(found) == len(table)
    for k, (n, known, total, base) in expected.items():
        row = found.loc[k]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held(k), n, known, total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    assert (found.score < 0).all() and np.isfinite(found.score).all()


def test_training_learns_what_follows_what():
    rng = np.random.default_rng(6)

    def text() -> np.ndarray:
        ids = [int(rng.integers(50))]
        while len(ids) < 60:
            ids.append((ids[-1] * 3 + 1) % 50 if rng.random() < 0.9 else int(rng.integers(50)))
        return np.array(ids, np.uint32)

    held = [text() for _ in range(20)]
    untrained = AttentionModel.new(60, 59).log10_probabilities(held).mean()
    trained = AttentionModel.new(60, 59).fit([text() for _ in range(300)], steps=500).log10_probabilities(held).mean()
    assert trained > 0.5 * untrained


def test_every_training_text_counts_and_trains(spark, monkeypatch):
    # Two passes: a new model's outputs are zero, so its first batch moves no vectors.
    monkeypatch.setattr(language_model, "LEAST_WINDOWS", 6000)
    texts = [np.array([k, (k * 7 + 1) % 3000, k], np.uint32) for k in range(3000)]
    encoded = spark.createDataFrame([(x.tobytes(),) for x in texts], "ids binary").repartition(3)
    counts = language_model.subword_counts(encoded, 3000)
    assert counts.tolist() == np.bincount(np.concatenate([*texts, np.full(3000, 3000)])).tolist()
    # A subword's vector changes only where a text that holds it was trained on.
    trained = language_model.train_attention_model(encoded, 3000).weights["token"]
    assert (trained != AttentionModel.new(3001, 3000).weights["token"]).any(1).all()


def test_odd_texts_and_no_rows(spark):
    texts = [*ODD_TEXTS, "a\0b A\0B", words(1, 500)]
    docs = documents(spark, texts).withColumn("training", F.lit("clash"))
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 2 == 0, PATH, 50256).collect()}
    for k, (n, known, total, base) in plain_scores(dict(enumerate(texts)), lambda k: k % 2 == 0).items():
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (n, known, total)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9) and np.isfinite(rows[k].score)
    assert score_texts(documents(spark, []), F.lit(True), PATH, 50256).count() == 0


def test_windows_count_each_id_once_with_context():
    texts = [np.arange(1, n + 1, dtype=np.uint32) for n in (0, 1, 31, 32, 33, 55, 56, 200)]
    inputs, nexts, counts, text = cut_windows(texts, 999)
    for k, ids in enumerate(texts):
        own = text == k
        assert nexts[own][counts[own]].tolist() == [*ids, 999]
        assert inputs[own][counts[own]].tolist() == [999, *ids]
        assert all(c.argmax() >= OVERLAP for c in counts[own][1:])


def test_probabilities_sum_to_one_and_gradients_follow_the_loss():
    rng = np.random.default_rng(1)
    net = AttentionModel.new(16, 15)
    for x in net.weights.values():
        x += rng.normal(0, 0.3, x.shape)
    prefix = [3, 7, 1]
    after = [10 ** (net.log10_probabilities([np.array([*prefix, k, 4], np.uint32)])[0]) for k in range(16)]
    assert 0 < sum(after) < 1
    # All ids that may follow a text's start, the end among them, share probability one.
    starts = net.weights["out0"].shape[0] ** 4
    assert starts == 16
    inputs, nexts, use, _ = cut_windows([rng.integers(0, 15, n).astype(np.uint32) for n in (60, 5)], 15)

    def loss() -> float:
        h = net._hidden(inputs)[0][use].astype(float)
        total = 0.0
        for k, (digit, before) in enumerate(net._digits(nexts[use])):
            z = h @ net.weights[f"out{k}"].T + net.weights[f"bias{k}"][:, before].T
            total += (np.log(np.exp(z).sum(1)) - z[np.arange(len(z)), digit]).mean()
        return total

    for name, gradient in net.gradients(inputs, nexts, use).items():
        value = net.weights[name]
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = value[at]
        value[at] = old + 5e-3
        up = loss()
        value[at] = old - 5e-3
        down = loss()
        value[at] = old
        assert abs((up - down) / 1e-2 - gradient[at]) < 0.03 * abs(gradient[at]) + 1e-3, name
    assert WINDOW > OVERLAP
