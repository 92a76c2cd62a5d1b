"""From raw documents to packed training sequences.

Five stages, each a function (spark, docs, folder) -> DataFrame whose result is
written as Parquet and read again by the next: bad text goes, repeated lines
go, of near copies one document stays, documents that repeat benchmark
passages go, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm import contamination, line_dedup, near_duplicates, packing, quality, queries
from runscope.llm.components import with_row_keys
from runscope.session import scratch_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. Null and empty texts are
    scored like any other."""
    score = quality.quality_score(queries.quality_model(spark, folder), F.col("text"))
    return docs.withColumn("text", F.col("text").cast("string")).where(score >= queries.QUALITY_THRESHOLD).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that are kept elsewhere; `n_chars` follows
    the text."""
    kept = line_dedup.remove_repeated_lines(docs.select(*COLUMNS))
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or
    one of those that share it."""
    rows = with_row_keys(docs.select(*COLUMNS))
    groups = near_duplicates.near_duplicate_groups(rows, id_column="row")
    gone = groups.where("row.key != component_id.key").select("row.key")
    return rows.withColumn("key", F.col("row.key")).join(gone, "key", "left_anti").select(*COLUMNS)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    rows = with_row_keys(docs.select(*COLUMNS))
    hits = contamination.benchmark_hits(rows, queries.read(spark, folder, "benchmark"), id_column="row")
    gone = hits.where("contaminated").select("row.key")
    return rows.withColumn("key", F.col("row.key")).join(gone, "key", "left_anti").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each kept document's place in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the `documents` table of `folder`. What a stage
    returns is written to the shared checkpoint folder."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_folder(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
