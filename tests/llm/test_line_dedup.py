from __future__ import annotations

from pyspark.sql import functions as F

from runscope.llm import line_dedup
from runscope.llm.line_dedup import remove_repeated_lines
from tests.llm.rows import ODD_TEXTS, documents, words


def cleaned(spark, texts):
    docs = documents(spark, texts).withColumn("gone", F.lit("clash")).withColumn("row", F.lit(1))
    out = remove_repeated_lines(docs)
    assert out.columns == docs.columns
    return [r.text for r in out.orderBy("doc_id").collect()]


def test_equal_and_similar_lines_stay_once(spark):
    notice = words(5, 60)
    close = notice.split()
    close[30] = "other"
    own = [words(s, 40) for s in range(20, 30)]
    texts = [
        f"{own[0]}\n{notice}\n\n{own[1]}",
        f"{notice}\n{own[2]}",
        f"{own[3]}\n{' '.join(close)}\n{own[4]}",
        f"{own[5]}\n{own[5]}\n{own[6]}",
        notice,
        own[7],
    ]
    assert cleaned(spark, texts) == [texts[0], own[2], f"{own[3]}\n{own[4]}", f"{own[5]}\n{own[6]}", "", own[7]]


def test_chains_of_similar_lines_form_one_group(spark):
    line = words(6, 80).split()
    texts = []
    for k in range(12):
        line[k * 6] = f"step{k}"
        texts.append(" ".join(line))
    assert cleaned(spark, texts) == [texts[0]] + [""] * 11


def test_lines_that_only_share_some_words_stay(spark):
    start = words(7, 20)
    texts = [f"{start} {words(s, 40)}" for s in range(40, 60)]
    assert cleaned(spark, texts) == texts


def test_long_words_are_compared_to_their_end(spark):
    # Made-up links, paths and words that begin alike.
    different = ["https://example.org/licence", "https://elsewhere.net/recipes/7", "/srv/data/measurements/2021/rain.csv", "/srv/data/pictures/winter/lake.png", "Andththwhes.", "Andththwhwh."]
    assert cleaned(spark, different) == different
    link = "https://example.org/" + words(9, 30).replace(" ", "/")
    assert cleaned(spark, [link, link[:-1] + "#"]) == [link, ""]


def test_near_copies_among_many_lines_from_one_template(spark):
    template = words(8, 25)
    lines = [f"{template} {words(s, 27)}" for s in range(100, 160)]
    copies = [f"{line.rsplit(' ', 1)[0]} other{k}" for k, line in enumerate(lines)]
    assert cleaned(spark, lines + copies) == lines + [""] * len(copies)


def test_crowded_buckets_lose_no_similar_lines(spark):
    # Made-up lines that share three quarters of their words, each with a copy that differs in its last word.
    template = words(8, 45)
    lines = [f"{template} {words(s, 15)}" for s in range(200, 320)]
    copies = [f"{line.rsplit(' ', 1)[0]} other{k}" for k, line in enumerate(lines)]
    texts = lines + copies
    sets = [{t[k : k + 5] for k in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 30
    assert cleaned(spark, texts) == [t if group[k] == k else "" for k, t in enumerate(texts)]


def test_only_pairs_that_may_be_similar_are_read(spark, monkeypatch):
    # Made-up lines that share a passage, in one bucket of several blocks, each with a copy that differs in its last word.
    passage = words(8, 30)
    lines = [f"{passage} {words(s, 30)}" for s in range(400, 460)]
    lines += [f"{line.rsplit(' ', 1)[0]} other{k}" for k, line in enumerate(lines)]
    texts = spark.createDataFrame(list(enumerate(lines)), "h1 long, line string")
    placed = texts.select("h1", F.lit(1).alias("bucket"), F.col("h1").alias("component"))
    monkeypatch.setattr(line_dedup, "BLOCK", 50)
    found = [(r.a, r.b) for r in line_dedup._pairs_across(placed, line_dedup._sketches(texts)).collect()]
    assert {(k, k + 60) for k in range(60)} <= set(found)
    assert len(found) == len(set(found)) < 2 * len(lines)


def test_scripts_without_spaces(spark):
    line = "".join(chr(0x4E00 + (k * k * 31 + 7 * k) % 3000) for k in range(120))
    assert cleaned(spark, [line, "新" + line[1:], line[::-1]]) == [line, "", line[::-1]]


def test_odd_texts_and_no_rows(spark):
    assert cleaned(spark, ODD_TEXTS) == [*ODD_TEXTS[:7], "x" + "\n" * 1]
    assert remove_repeated_lines(documents(spark, [])).count() == 0
    unnamed = documents(spark, ["same line here", "same line here"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.text for r in remove_repeated_lines(unnamed).collect()) == ["", "same line here"]


def test_rows_that_share_an_id_are_texts_of_their_own(spark):
    shared, own, other = words(61, 40), words(62, 40), words(63, 40)
    rows = [(1, f"{shared}\n{own}"), (2, f"{shared}\n{other}"), (2, f"{own}x\n{words(64, 40)}"), (None, shared), (None, words(65, 40)), (3, "same row"), (3, "same row")]
    texts = [r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()]
    assert sorted(texts) == sorted([rows[0][1], other, words(64, 40), "", rows[4][1], "same row", ""])
