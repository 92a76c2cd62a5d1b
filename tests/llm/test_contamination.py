from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from runscope.llm import contamination as co
from tests.llm.rows import ODD_TEXTS, documents, words


def split(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text: str | None, items: dict[int, str | None], size: int = 13) -> tuple:
    doc = split(text)
    hit, found = set(), set()
    for name, item in items.items():
        item = split(item)
        n = min(size, len(item))
        windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
        for k in range(len(doc) - n + 1 if n else 0):
            if tuple(doc[k : k + n]) in windows:
                hit.update(range(k, k + n))
                found.add(str(name))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(doc)


ITEMS = {1: words(1, 40), 2: words(2, 13), 3: words(3, 12), 10: "Alpha, beta", 11: "zulu", 12: None, 13: "...", 14: "the the the the the the the the the the the the the the the", 15: words(1, 40)}


@pytest.mark.parametrize("slice_bytes", [co.SLICE_BYTES, 150])
def test_hits_equal_comparing_every_window_everywhere(spark, slice_bytes):
    a, b = words(1, 40).split(), words(9, 600)
    texts = ODD_TEXTS + [
        words(1, 40), b, f"{b} {' '.join(a[5:19])} {b}", " ".join(a[:12]), f"{b[:99]}. {words(3, 12).upper()}! {b[:50]}", "alpha BETA gamma", "beta alpha", "Zulu; zulus",
        "the " * 30, " ".join(a[20:] + a[:20]), words(2, 13) + words(2, 13), f"{words(2, 13)}-{words(3, 12)}",
        " ".join(a[:7]), " ".join(a[7:30]),  # a passage that ends one text and goes on in the next
    ]
    docs = documents(spark, texts).withColumn("hits", F.lit("clash"))
    benchmark = spark.createDataFrame([*ITEMS.items(), (2, ITEMS[2]), (None, "nothing here")], "item_id long, text string")
    found = co.benchmark_hits(docs, benchmark, slice_bytes=slice_bytes).withColumn("digest", co.items_digest())
    rows = {r.doc_id: (r.n_words, r.n_hit, len(r["items"]), r.digest, r.contaminated) for r in found.collect()}
    assert rows == {k: plain_hits(t, ITEMS) for k, t in enumerate(texts)}


@pytest.mark.parametrize("slice_bytes", [co.SLICE_BYTES, 150])
def test_rows_without_an_id_of_their_own_have_their_own_results(spark, slice_bytes):
    texts = [words(1, 40), words(2, 13), words(9, 70), words(1, 40)]
    benchmark = spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")
    for name in (None, 7):
        docs = documents(spark, texts).withColumn("doc_id", F.lit(name).cast("long"))
        found = co.benchmark_hits(docs, benchmark, slice_bytes=slice_bytes).collect()
        assert {r.doc_id for r in found} == {name}
        assert sorted((r.n_words, r.n_hit) for r in found) == sorted(plain_hits(t, ITEMS)[:2] for t in texts)


def test_tables_without_rows(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert co.benchmark_hits(documents(spark, []), benchmark).count() == 0
    row = co.benchmark_hits(documents(spark, ["one two"]), benchmark).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
