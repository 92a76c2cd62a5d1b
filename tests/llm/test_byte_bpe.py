from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from runscope.llm import byte_bpe
from tests.llm.rows import ODD_TEXTS, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_pieces_give_the_ids_of_the_whole_text():
    tokens, rng = byte_bpe.encoding(RANKS), random.Random(3)
    parts = ["word", " ", "  ", "\n", "'s", "'", "7", "é", "東京", "!", "　", "\x1c", "\x85", "\t", "   \n ", "😀"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randrange(60)))
        assert byte_bpe.encode_text(text, tokens, piece=rng.randrange(2, 9)) == tokens.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 1_200_000 + "end", "\n" * 1_200_000, "a" * 400_000, "some words and " * 100_000, "x" + " " * 1_100_000 + "\ny"])
def test_very_long_texts_come_back(text):
    tokens = byte_bpe.encoding(RANKS)
    assert tokens.decode_bytes(byte_bpe.encode_text(text, tokens)) == text.encode()


def test_odd_texts_and_repeated_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, "again", "again"]).withColumn("ids", F.lit("clash"))
    rows = docs.withColumn("found", byte_bpe.encode(F.col("text"), RANKS)).withColumn("back", byte_bpe.decode(F.col("found"), RANKS)).collect()
    tokens = byte_bpe.encoding(RANKS)
    assert len(rows) == len(ODD_TEXTS) + 2
    for row in rows:
        assert row.found == tokens.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    empty = documents(spark, [])
    assert empty.select(byte_bpe.encode(F.col("text"), RANKS)).collect() == []


def test_whole_table(spark, sf01):
    from hashlib import sha256

    from runscope.llm import queries

    tokens = byte_bpe.encoding(RANKS)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = queries.byte_bpe_round_trip(spark, sf01).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokens.encode_ordinary(texts[row.doc_id])
        assert tuple(row)[1:] == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(texts[row.doc_id].encode()).hexdigest())
