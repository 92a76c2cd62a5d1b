"""All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from runscope.llm import queries, secret_scan
from tests.llm.rows import ODD_TEXTS, documents

KEY = "AKIA" + "Q7" * 8
PATTERNS = {
    "assign": (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def plain_spans(text: str | None) -> list[str]:
    found = []
    for k, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), k, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def test_spans_equal_a_plain_search(spark):
    texts = ODD_TEXTS + [
        f"Password = 'abcdef' and 東京🙂 {KEY}", "token:token:abcdefgh", "secret=short PASSWD=longer1", "0123456789abcdef" * 4, "AKIASHORT " + KEY + "é",
        f'api_key="{"ab12" * 9}", apikey: x', "token=" * 400, "token=é " * 700 + KEY, "🙂" * 50 + "secret: " + "f" * 30, "toKen = ſecret:abcdefgh",
    ]
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(documents(spark, texts).withColumn("spans", F.lit("clash"))).collect()}
    for k, text in enumerate(texts):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in rows[k].spans] == plain_spans(text), text


def test_whole_table_equals_a_plain_search(spark, sf01):
    texts = spark.read.parquet(f"{sf01}/documents.parquet").toPandas().set_index("doc_id").text
    found = queries.secrets(spark, sf01).toPandas().set_index("doc_id")
    assert len(found) == len(texts)
    for k, text in texts.items():
        assert found.base_sha256[k] == hashlib.sha256(",".join(plain_spans(text)).encode()).hexdigest()


def test_values_are_told_apart_by_their_owners(spark):
    shared, own = f"token={'5a' * 10}", f"secret={'b6' * 10}"
    docs = documents(spark, [shared, shared, f"{shared} {own}", own, own, None], ["a", "b", "c", "d", "d", None])
    rows = {r.doc_id: (r.n_examples, r.n_owner_specific) for r in secret_scan.scan_secrets(docs).collect()}
    assert rows == {0: (1, 0), 1: (1, 0), 2: (1, 1), 3: (0, 1), 4: (0, 1), 5: (0, 0)}
    assert secret_scan.scan_secrets(documents(spark, [])).count() == 0
