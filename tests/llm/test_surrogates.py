"""All personal data here is made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from runscope.llm import surrogates
from tests.llm.rows import ODD_TEXTS, documents

MAIL, PHONE, CARD, HOST = "jo.doe7@mail.example.com", "+1 (386) 555-3733", "4111 1111 1111 1111", "10.20.30.40"


def replaced(spark, texts, key="k"):
    docs = documents(spark, texts).withColumn("id", F.lit("clash")).withColumn("new", F.lit(2))
    out = surrogates.replace_personal_data(docs, key)
    assert out.columns == docs.columns
    return [r.text for r in out.orderBy("doc_id").collect()]


def luhn(number: str) -> int:
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10


def test_surrogates_keep_kind_form_and_reference(spark):
    texts = [f"Write {MAIL}, call {PHONE}; {CARD} from {HOST}.", f"{MAIL.upper()}|{HOST}", "Mrs. Tallen met Mr Orbeck and Госпожа Иванова. 078-05-1120"]
    a, b, c = replaced(spark, texts)
    m = re.fullmatch(r"Write ([a-z]{2}\.[a-z]{3}\d[a-z]{4}@example\.\w+), call (\+1 \(\d{3}\) \d{3}-\d{4}); (4\d{3} \d{4} \d{4} \d{4}) from ([\d.]+)\.", a)
    assert m and luhn(m[3]) == 0 and not {MAIL, PHONE, CARD, HOST} & set(m.groups())
    assert b == f"{m[1]}|{m[4]}"
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+na met Mr [A-Z][a-z]+nor and Госпожа [А-Я][а-я]+на\. \d{3}-\d{2}-\d{4}", c) and "Tallen" not in c
    assert replaced(spark, texts) == [a, b, c] and replaced(spark, texts, "other key") != [a, b, c]


def test_whole_names_and_all_spellings_are_one_entity(spark):
    texts = ["Mrs. Anna Tallen came. Tallen's friend Anna left; Mrs Tallen and Mr. J. Tallen stayed.", "Mr. Orbeck, Mr Orbeck", "+1 386 555 3733 or +1-386-555-3733"]
    a, b, c = replaced(spark, texts)
    m = re.fullmatch(r"Mrs\. (\w+na) (\w+na) came\. (\w+)'s friend (\w+) left; Mrs (\w+) and Mr\. [A-Z]\. (\w+nor) stayed\.", a)
    assert m and m[1] == m[4] and m[2] == m[3] == m[5] and "Tallen" not in a and "Anna" not in a
    first, second = b.split(", ")
    assert first.replace(".", "") == second != "Mr Orbeck"
    first, second = c.split(" or ")
    assert first.replace(" ", "-") == second != "+1-386-555-3733" and second.startswith("+1-")


def test_entities_stay_distinct_and_meet_no_real_one(spark):
    # All 256 addresses of a small set, with draws from a space that surely collides.
    numbers = [f"{k:03d}-{k % 90 + 10}-{7 * k % 9000 + 1000}" for k in range(900)] + [f"1.2.3.{k}" for k in range(250)]
    table = surrogates.surrogate_table(spark.createDataFrame([(n,) for n in numbers], "entity string"), "k").toPandas()
    assert len(table) == len(numbers) == table.surrogate.nunique()
    assert not set(table.surrogate) & set(numbers)


def test_clashing_draws_are_repeated(spark, monkeypatch):
    # A drawing that gives every entity of a size the same first surrogate.
    monkeypatch.setattr(surrogates, "surrogate", lambda entity, key, attempt: F.when(attempt == 0, F.lit("same")).when(attempt == 1, F.lit("b")).otherwise(F.concat(entity, attempt.cast("string"))))
    table = surrogates.surrogate_table(spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("B",)], "entity string"), "k").toPandas().set_index("entity").surrogate
    assert table["a"] == "same" and table["B"] == table["b"] and table.nunique() == 4 and not set(table) & {"a", "b", "c", "d"}


def test_odd_texts_null_ids_and_no_rows(spark):
    assert replaced(spark, ODD_TEXTS) == ODD_TEXTS
    assert surrogates.replace_personal_data(documents(spark, []), "k").count() == 0
    docs = documents(spark, [f"x {MAIL}", f"{HOST}", "plain"]).withColumn("doc_id", F.lit(None).cast("long"))
    texts = [r.text for r in surrogates.replace_personal_data(docs, "k").collect()]
    assert len(texts) == 3 and not any(MAIL in t or HOST in t for t in texts)


def test_more_names_than_short_surrogates(spark, monkeypatch):
    """With two syllables there are 16 short names for these 40 made-up ones."""
    monkeypatch.setattr(surrogates, "SYLLABLES", {script: [s[k % 2] for k in range(16)] for script, s in surrogates.SYLLABLES.items()})
    names = ["Mr. " + "".join("abcdefgh"[int(d)] for d in f"{k:03o}").capitalize() + "el" for k in range(40)]
    table = surrogates.surrogate_table(spark.createDataFrame([(n,) for n in names], "entity string"), "key").collect()
    assert len({r.surrogate for r in table}) == len(table) == 40
