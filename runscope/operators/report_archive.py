"""Sectioned report documents back into one long table of cells.

A document is one row, so splitting it into sections, lines and cells is done
with array functions inside that row: no shuffle, and documents are processed
in parallel across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions.numeric import parse_number
from runscope.operators.grouping import MISSING_SENTINEL
from runscope.operators.running import running_aggregates

RAW_SECTION = "Raw results of each run"


def split_reports(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """(file_name, section, row_no, column_name, value) for every cell of every
    data line after a section's header. Sections are separated by empty lines;
    a section's name is its first line without ':'; only lines with a comma
    are data; cells beyond the header's width are dropped."""
    text = F.regexp_replace(F.col(content_col), r"^\n+|\n+$", "")
    sections = files.select(
        F.col(name_col).alias("file_name"), F.explode(F.split(text, r"\n(\n)+")).alias("_s")
    )
    lines = sections.select("file_name", F.split("_s", "\n").alias("_l"))
    data = lines.select(
        "file_name",
        F.regexp_replace(F.col("_l")[0], ":", "").alias("section"),
        F.filter("_l", lambda x: x.contains(",")).alias("_d"),
    ).filter(F.size("_d") >= 2)
    rows = data.select(
        "file_name",
        "section",
        F.split(F.col("_d")[0], ",", -1).alias("_h"),
        F.posexplode(F.slice("_d", 2, F.size("_d"))).alias("_r", "_row"),
    )
    cells = rows.select(
        "file_name",
        "section",
        (F.col("_r") + 1).cast("int").alias("row_no"),
        "_h",
        F.posexplode(F.split("_row", ",", -1)).alias("_c", "value"),
    ).filter(F.col("_c") < F.size("_h"))
    return cells.select("file_name", "section", "row_no", F.col("_h")[F.col("_c")].alias("column_name"), "value")


def report_trend(files: DataFrame) -> DataFrame:
    """Archived reports (`file_name`, `content`) as a history: for each its runs,
    their mean times and cold starts, and its mean runtime over that of the
    report before it in the same folder.

    Cells that are no numbers, and the value that stands for missing ones, are
    left out. A report is `complete` if it states as many successful runs as it
    lists. Reports that don't open with a valid time (UTC) have no place in the
    order. The report before is a running maximum over the order, so a folder
    that holds most reports is spread over many tasks."""
    cells = split_reports(files).where(F.col("section") == RAW_SECTION)
    value = F.nullif(parse_number("value"), F.lit(float(MISSING_SENTINEL)))
    of = lambda column: F.when(F.col("column_name") == column, value)
    means = {"avg_runtime": "runtime", "avg_round_trip_time": "roundTripTime", "avg_latency": "latency"}
    listed = cells.groupBy("file_name").agg(F.max("row_no").cast("long").alias("runs"), *(F.avg(of(c)).alias(name) for name, c in means.items()), F.sum(of("newcontainer")).cast("long").alias("cold_starts"))

    opening = F.regexp_extract("content", r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?", 0)
    raw = F.filter(F.split("content", r"\n(\n)+"), lambda s: F.regexp_replace(F.substring_index(F.ltrim(s, F.lit("\n")), "\n", 1), ":", "") == RAW_SECTION)
    stated = F.filter(F.split(F.array_join(raw, "\n"), "\n"), lambda line: line.startswith("Successful Runs: "))
    folder = F.regexp_extract("file_name", r"(?s)^(.*)/", 1)
    reports = files.select("file_name", folder.alias("folder"), F.concat(opening, F.lit("+00:00")).try_cast("timestamp").alias("written_at"), stated.alias("stated")).join(listed, "file_name", "left")
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    reports = reports.withColumns({"runs": zero("runs"), "cold_starts": zero("cold_starts")})
    reports = reports.withColumn("complete", F.array_contains("stated", F.concat(F.lit("Successful Runs: "), F.col("runs").cast("string")))).drop("stated")

    before = F.struct("written_at", "file_name", "avg_runtime")
    timed = running_aggregates(reports.where("written_at is not null"), ["folder"], [F.col("written_at"), F.col("file_name")], {"before": ("max", before)}, exclusive=True)
    untimed = reports.where("written_at is null").withColumn("before", F.lit(None).cast(timed.schema["before"].dataType))
    return timed.unionByName(untimed).select(
        "file_name", "folder", "written_at", "runs", *means, "cold_starts", "complete",
        F.col("before.file_name").alias("previous_file"), F.try_divide("avg_runtime", "before.avg_runtime").alias("runtime_ratio"),
    )


def write_sections(cells: DataFrame, path: str) -> None:
    """One output folder (table) per section name."""
    cells.write.mode("overwrite").partitionBy("section").parquet(path)
