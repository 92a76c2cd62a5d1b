from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from runscope.llm import near_duplicates as nd
from runscope.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, words


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not found:
        return 0
    shingles = [" ".join(found[k : k + size]) for k in range(max(1, len(found) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes: list, linked) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[a] < label[b] and linked(a, b):
                    label[b], changed = label[a], True
    return label


def test_fingerprints_and_groups_equal_comparing_all_pairs(spark):
    base = words(1, 300).split()
    near = []
    for k in range(40):
        copy = list(base)
        copy[(k * 7) % 300] = f"changed{k % 9}"
        near.append(" ".join(copy))
    texts = ODD_TEXTS + near + [words(s, 5 + 9 * s) for s in range(2, 30)] + near[:5]
    docs = documents(spark, texts).withColumn("id", F.lit("clash")).withColumn("fingerprint", F.lit(1))
    rows = {r.doc_id: r for r in nd.near_duplicate_groups(docs).collect()}
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: int(r.fingerprint, 16) for k, r in rows.items()} == prints
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows.values())
    expected = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {k: r.component_id for k, r in rows.items()} == expected


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(30)]
    for v in values[:20]:
        for _ in range(6):
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.append(v)
    values += [0, (1 << 64) - 1, 1 << 63, 3]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = nd.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2
    assert {v: found.get(v, v) for v in signed} == plain_groups(signed, near)


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(300, 500)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(300, 500)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_documents_and_null_ids(spark):
    assert nd.near_duplicate_groups(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b c d", "a b c d"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, 5))
    assert sorted((r.doc_id or 0, r.component_id) for r in nd.near_duplicate_groups(docs).collect()) == [(0, 5), (5, 5)]
