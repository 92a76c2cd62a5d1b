from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from runscope.llm import collocations as co
from tests.llm.rows import ODD_TEXTS, documents, words

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_counts(rows, longest=4):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            n[lang] += len(found)
            for k in range(1, longest + 1):
                f.update((lang, tuple(found[i : i + k])) for i in range(len(found) - k + 1))
    return f, n


def plain(rows, threshold=30, inside=80, most=2000):
    f, n = plain_counts(rows)
    often = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= threshold}
    longer = Counter()
    for (lang, p), a in often.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                longer[lang, p[i : i + k]] = max(a, longer[lang, p[i : i + k]])
    found = []
    for (lang, p), a in often.items():
        if 100 * longer[lang, p] < 80 * a:
            cuts = [(f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(p).encode(), l, r))
    rank, out = Counter(), []
    for lang, score, a, p, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= most:
            out.append((lang, rank[lang], p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def mined(docs, **options):
    return sorted(tuple(r) for r in co.collocations(docs, **options).collect())


@pytest.mark.parametrize("shards, places", [(1, 1 << 16), (3, 64), (2, 1 << 16)])
def test_counts_equal_counting_everything(spark, monkeypatch, shards, places):
    monkeypatch.setattr(co, "CHUNK_BYTES", 3000)
    rng = random.Random(5)
    texts = [re.sub(" ", lambda _: rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", " A"]), words(k % 40, rng.randrange(80), 30)) for k in range(300)]
    docs = documents(spark, texts).withColumn("phrase", co.F.lit("clash"))
    found = {(r.lang, r.phrase): r.n for r in co.phrase_counts(docs, 12, shards=shards, places=places).collect()}
    f, n = plain_counts([("en", t) for t in texts])
    assert found == {(lang, " ".join(p)): a for (lang, p), a in f.items() if a >= 12} | {("en", ""): n["en"]}


def test_phrases_that_share_places_are_counted_whole(spark):
    rng = random.Random(1024)
    passages = [" ".join(f"w{rng.randrange(400)}" for _ in range(6)) for _ in range(150)]
    texts = [" ".join(rng.choice(passages) for _ in range(5)) for _ in range(400)]
    found = {(r.lang, r.phrase): r.n for r in co.phrase_counts(documents(spark, texts).coalesce(1), 12, places=1024).collect()}
    f, n = plain_counts([("en", t) for t in texts])
    assert found == {(lang, " ".join(p)): a for (lang, p), a in f.items() if a >= 12} | {("en", ""): n["en"]}


def test_odd_texts(spark):
    texts = [*ODD_TEXTS, *["the Same LINE again, again; the same line"] * 40, "東京 都 ü " * 50, "a a a a a a " * 20, "x" * 100_000 + " y", " ".join(["so it goes"] * 50_000)]
    docs = documents(spark, texts)
    langs = [None if k % 5 == 0 else "" if k % 7 == 0 else "en" for k in range(len(texts))]
    docs = spark.createDataFrame([(k, t, g) for k, (t, g) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string")
    assert mined(docs) == plain(zip(langs, texts))
    assert mined(docs, most=2) == plain(zip(langs, texts), most=2)
    assert mined(docs.limit(0)) == []


def test_whole_table(spark, sf01):
    from runscope.llm import queries

    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    found = sorted(tuple(r) for r in queries.phrase_collocations(spark, sf01).collect())
    assert found and found == plain(rows)
