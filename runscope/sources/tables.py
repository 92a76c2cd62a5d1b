"""Access to a folder of Parquet tables, one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "run_records")


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record_id. Stored result files can be pulled twice, giving
    identical rows; projecting first keeps the shuffle to the needed columns.

    Rows of one record id are exact copies, so a plain `distinct` over the
    projected columns is the same as keeping one row per record id, and runs
    as a hash aggregate. Map columns cannot be grouping keys; with one of
    those, one row per record id is kept instead (a sort-based aggregate)."""
    if columns is not None:
        cols = list(dict.fromkeys(["record_id", *columns]))
        df = df.select(*cols)
    if any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        return df.dropDuplicates(["record_id"])
    return df.distinct()


def valid(df: DataFrame) -> DataFrame:
    """Runs whose call returned a probe result (the probe always writes version)."""
    return df.filter(F.col("version").isNotNull())


def runs(spark: SparkSession, folder: str, columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Valid runs, one per record_id, restricted to `columns` (plus record_id).
    `where` filters the stored rows before deduplication (copies are equal, so
    this is the same as filtering after) and reaches the Parquet scan."""
    df = valid(run_records(spark, folder))
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*dict.fromkeys(["record_id", *columns]))
    return distinct_records(df)


def records(spark: SparkSession, folder: str, columns: list[str] | None = None,
            where: Column | None = None) -> DataFrame:
    """Every stored result file once, valid or not (`where` as in `runs`)."""
    df = run_records(spark, folder)
    return distinct_records(df if where is None else df.filter(where), columns)
