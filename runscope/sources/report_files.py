"""Archived report documents, one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_reports(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """(file_name, content) for every report file under `path`; each file is
    one row, so documents are split in parallel across tasks."""
    return (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .format("text")
        .load(path)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    )
