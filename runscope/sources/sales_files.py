"""Uploaded sales CSV files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runscope.operators.running import materialize


def lines_of_files(files: DataFrame, name_col: str = "file_name", text_col: str = "value") -> DataFrame:
    """(file_name, line_no, line) from (file_name, whole text) rows; line_no is
    0-based and a final line break does not make an extra empty line."""
    text = F.regexp_replace(F.col(text_col), r"\n$", "")
    return files.select(F.col(name_col).alias("file_name"), F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line")).select(
        "file_name", F.col("line_no").cast("long").alias("line_no"), "line"
    )


def read_sales_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every CSV file under `path`, numbered from 0 within their file.

    Files are read with the splittable line reader, so one very large file is
    spread over many tasks. A line's number is its position in the file: the
    order of the splits (their byte offset) and of the lines within a split.
    Only the splits are counted up, so no file is numbered in one task.
    Lines are split on '\n' only; a '\r' before it stays in the line."""
    lines = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
        )
    )
    return number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from (file_name, _block, line) rows straight
    from a text scan: the row id, taken right at the scan, follows the line
    order within a split without gaps, and `_block` (the split's byte offset)
    orders the splits of a file. The rows are written once, since another scan
    could give them other ids."""
    ordered = materialize(lines.withColumn("_row", F.monotonically_increasing_id()), "lines")
    splits = ordered.groupBy("file_name", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("file_name", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return ordered.join(shifts, ["file_name", "_block"]).select("file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")
