"""Small documents for the tests of the corpus operators. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, known: int = 400) -> str:
    """`n` made-up words from a vocabulary of `known`."""
    rng = random.Random(seed)
    return " ".join("".join("aeioubdklmnrst"[(w * 7 + k * k * 3 + w // (k + 1)) % 14] for k in range(2 + w % 6)) for w in (rng.randrange(known) for _ in range(n)))


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    sources = sources or ["s"] * len(texts)
    rows = [(k, t, "en", s, None if t is None else len(t)) for k, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "Zwölf Wörter — über 東京 ÄÖ", "!!!", "a" * 5000, "x\n" * 300]
