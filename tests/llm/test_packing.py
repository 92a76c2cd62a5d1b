from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from runscope.llm import packing, queries
from tests.llm.rows import ODD_TEXTS, documents, words


def test_every_word_is_placed_once_without_conflicts(spark):
    texts = ODD_TEXTS + [words(s, (s * 37) % 300) for s in range(300)] + [words(1, 90)] * 60 + [words(2, 2500)]
    sources = [None if k % 11 == 0 else "hot" if k % 3 == 0 else f"s{k % 17}" for k in range(len(texts))]
    docs = documents(spark, texts, sources).withColumn("size", F.lit(1)).withColumn("block", F.lit("clash"))
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, 256).collect():
        bins[r.bin_id].append(r)
        pieces[r.doc_id].append(r)
    for k, text in enumerate(texts):
        spans = sorted((r.first_unit, r.n_units) for r in pieces[k])
        assert sum(n for _, n in spans) == len((text or "").split())
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
    for rows in bins.values():
        rows.sort(key=lambda r: (r.bin_offset, r.n_units))
        assert all(a.bin_offset + a.n_units == b.bin_offset for a, b in zip(rows, rows[1:])) and rows[-1].bin_offset + rows[-1].n_units <= 256
        held = [sources[r.doc_id] for r in rows if sources[r.doc_id]]
        assert len(held) == len(set(held))
        same = [texts[r.doc_id] for r in rows if texts[r.doc_id]]
        assert len(same) == len(set(same))


def test_tightest_compatible_bin_is_chosen():
    lengths, sources, clusters = [70, 60, 50, 28, 28], ["a", "b", "c", "a", "d"], [1, 2, 3, 4, 5]
    # 28 fits the first bin most tightly, but the first 28 is of the source there.
    assert packing.best_fit(lengths, sources, clusters, 100) == ([0, 1, 2, 1, 0], [0, 0, 0, 60, 70])
    assert packing.best_fit([5, 5, 5], [None] * 3, [9, 9, None], 100)[0] == [0, 1, 0]


def test_best_fit_equals_trying_every_bin():
    import random

    rng = random.Random(1)
    items = sorted(((rng.randrange(1, 60), rng.choice("aab") + str(rng.randrange(4)), rng.randrange(30)) for _ in range(400)), reverse=True)
    bins: list[list] = []
    for n, s, c in items:
        fits = [b for b in bins if b[0] >= n and s not in b[1] and c not in b[2]]
        best = min(fits, key=lambda b: b[0], default=None)
        if best is None:
            bins.append(best := [100, set(), set()])
        best[0] -= n
        best[1].add(s)
        best[2].add(c)
    chosen, used = packing.best_fit(*map(list, zip(*items)), 100)
    room = defaultdict(lambda: 100)
    for (n, _, _), b in zip(items, chosen):
        room[b] -= n
    assert sorted(room.values()) == sorted(b[0] for b in bins)


def test_no_documents(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_near_copies_from_different_sources_share_no_bin(spark, tmp_path):
    text = words(3, 100)
    texts = [text, text.upper(), text.replace(" ", "  "), words(4, 100)]
    documents(spark, texts, ["a", "b", "c", "d"]).write.parquet(f"{tmp_path}/documents.parquet")
    bins = {r.doc_id: r.bin_id for r in queries.packed_documents(spark, str(tmp_path)).collect()}
    assert len(bins) == 4 and len({bins[k] for k in range(3)}) == 3
