"""The sales transform applied to CSV files as they arrive, merged into a
sales table keyed by order id: a new order id is inserted, one already present
is left unchanged (the first file wins; within a file the lowest line wins).

Each micro-batch writes only its own partitions (`ingest_batch=<id>`) and keeps
only order ids (and rejected lines) that earlier batches did not store, so a
retried batch replaces its own output and a re-delivered file changes nothing.
Within one batch, files count in name order, the order they arrive in.
Files arrive as lines (the splittable reader), so one large file is spread
over tasks; lines are numbered within each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runscope.operators import sales
from runscope.sources.sales_files import number_lines
from runscope.streaming.ingest import BATCH_COLUMN, append_batch, read_stored, stored_before, unseen


def merge_sales_batch(lines: DataFrame, batch_id: int, target: str, rejected: str) -> None:
    """Parses one batch of (file_name, line_no, line) rows and merges it."""
    spark = lines.sparkSession
    parsed = sales.parse_lines(lines).persist()
    try:
        fresh = sales.derive(sales.first_per_order(parsed))
        fresh = unseen(fresh, stored_before(spark, target, batch_id, ["order_id"]), ["order_id"])
        append_batch(fresh.select(*sales.OUTPUT_COLUMNS, "file_name", "line_no"), target, batch_id, [])
        key = ["file_name", "line_no"]
        bad = unseen(sales.rejects(parsed), stored_before(spark, rejected, batch_id, key), key)
        append_batch(bad, rejected, batch_id, [])
    finally:
        parsed.unpersist()


def start_sales_upsert(spark: SparkSession, landing: str, work: str, *, max_files: int | None = 100,
                       available_now: bool = True, name_from: str | None = None) -> StreamingQuery:
    """Streams CSV files under `landing` into `work/sales` and `work/rejects`.
    `name_from` strips a path prefix so stored file names are relative."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(landing).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    if name_from:
        files = files.withColumn("file_name", F.substring_index("file_name", name_from, -1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_sales_batch(number_lines(batch), batch_id, f"{work}/sales", f"{work}/rejects")

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SALES_SCHEMA = (
    "region string, country string, item_type string, sales_channel string, order_priority string,"
    " order_date date, order_id bigint, ship_date date, units_sold bigint, unit_price decimal(18,2),"
    " unit_cost decimal(18,2), total_revenue decimal(18,2), total_cost decimal(18,2), total_profit decimal(18,2),"
    " order_processing_time int, gross_margin decimal(18,2)"
)


def read_sales_table(spark: SparkSession, work: str) -> DataFrame:
    stored = read_stored(spark, f"{work}/sales")
    return spark.createDataFrame([], SALES_SCHEMA) if stored is None else stored.select(*sales.OUTPUT_COLUMNS)


def read_rejects_table(spark: SparkSession, work: str) -> DataFrame:
    stored = read_stored(spark, f"{work}/rejects")
    empty = "file_name string, line_no bigint, reason string, line string"
    return spark.createDataFrame([], empty) if stored is None else stored.drop(BATCH_COLUMN)
