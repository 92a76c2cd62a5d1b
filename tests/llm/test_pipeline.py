from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from runscope.llm import queries
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, words


def test_stages_remove_what_they_should_and_nothing_else(spark, sf01):
    passage = spark.read.parquet(f"{sf01}/benchmark.parquet").first().text
    kept = [words(s, 200) for s in range(6)]
    near = kept[1].split()
    near[50] = "other"
    docs = documents(spark, [*kept, kept[0], " ".join(near), passage])
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, sf01)
    assert {r.doc_id: r.text for r in lines.collect()} == dict(enumerate([*kept, "", "", passage]))
    assert lines.where("n_chars != char_length(text)").count() == 0
    copies = corpus_pipeline.drop_near_copies(spark, docs, sf01)
    ids = {r.doc_id for r in copies.collect()}
    assert {0, 2, 3, 4, 5, 8} <= ids and 6 not in ids
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_copies(spark, docs, sf01).collect()} == set(range(8))


def test_rows_that_share_an_id_are_told_apart(spark, sf01):
    passage = spark.read.parquet(f"{sf01}/benchmark.parquet").first().text
    a, b, c = (words(s, 200) for s in range(3))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (4, passage), (4, c), (None, a)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], SCHEMA)
    found = lambda stage: sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, sf01).collect())
    assert found(corpus_pipeline.drop_near_copies) == sorted([(1, a), (2, b), (3, c), (4, passage)])
    assert found(corpus_pipeline.drop_benchmark_copies) == sorted((k or 0, t) for k, t in rows if t != passage)


def test_odd_documents_and_no_documents_pass_every_stage(spark, sf01):
    for texts in ([], ODD_TEXTS):
        docs = documents(spark, texts).withColumn("score", F.lit("clash")).withColumn("id", F.lit(None).cast("string"))
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, sf01)
            assert out.columns == list(corpus_pipeline.COLUMNS)
            out.collect()
        assert corpus_pipeline.pack(spark, docs, sf01).select("doc_id").distinct().count() == len(texts)


def test_whole_run(spark, sf01):
    packed = corpus_pipeline.run(spark, sf01).toPandas()
    n = queries.read(spark, sf01, "documents").count()
    assert 0.4 * n < packed.doc_id.nunique() < n
    assert packed.groupby("bin_id").n_units.sum().max() <= 1024
