"""Writing run tables, sales CSV files and side tables."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators.sales import OUTPUT_HEADER, csv_line


def write_runs(runs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Stores run records partitioned by experiment. Rewriting an experiment
    replaces its partition (dynamic overwrite), so a rerun never appends twice."""
    (
        runs.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("experiment")
        .format(fmt)
        .save(path)
    )


def sales_target(file_name: F.Column, root: str = "") -> F.Column:
    """'<stem>-et<ext>' for an input file, with its folders below `root`."""
    path = F.regexp_replace(file_name, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    inside = f"{root.rstrip('/')}/"
    name = F.when(path.startswith(inside), F.substr(path, F.lit(len(inside) + 1))).otherwise(F.substring_index(path, "/", -1))
    return F.regexp_replace(name, r"^(.*?)(\.[^./]*)?$", "$1-et$2")


def write_sales_csv(sales: DataFrame, out_dir: str, source: str = "") -> None:
    """One CSV per input file, named '<stem>-et<ext>', with the header first and
    M/d/yyyy dates. Files keep their folders below `source`, so uploads of the
    same name stay apart. Fails if an output file exists already.

    Rows are repartitioned by target file so each file is written by one task,
    and sorted within the task so the header leads."""
    spark = sales.sparkSession
    root = _absolute(spark, source) if source else ""
    body = sales.select(sales_target(F.col("file_name"), root).alias("target"), F.lit(1).alias("_k"),
                        csv_line(sales).alias("value"))
    heads = body.select("target").distinct().select("target", F.lit(0).alias("_k"), F.lit(OUTPUT_HEADER).alias("value"))
    out = heads.unionByName(body).repartition("target").sortWithinPartitions("target", "_k")
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    out.drop("_k").write.partitionBy("target").text(staging)
    _publish_parts(spark, staging, out_dir)


def _absolute(spark: SparkSession, path: str) -> str:
    """The path as file listings show it, without scheme and host."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getRawPath()


def _publish_parts(spark: SparkSession, staging: str, out_dir: str) -> None:
    """Moves each `target=<name>` folder's single part file to `<out_dir>/<name>`
    and removes the staging folder this job wrote."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(staging)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("target="):
            parts = [f.getPath() for f in fs.listStatus(status.getPath()) if f.getPath().getName().startswith("part-")]
            moves += [(part, jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{unquote(name[len('target='):])}")) for part in parts]
    taken = [str(dest) for _, dest in moves if fs.exists(dest)]
    if not taken:
        for part, dest in moves:
            fs.mkdirs(dest.getParent())
            fs.rename(part, dest)
    fs.delete(root, True)
    if taken:
        raise FileExistsError(f"not overwritten: {', '.join(taken)}")


def folder_size(spark, path: str) -> int:
    """Total bytes under `path` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0
