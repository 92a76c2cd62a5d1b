"""Cold starts and call numbers kept current while results land, however late.

Calls are stored in folders by container and never rewritten. A batch numbers
its own calls among the later ones of their containers, and adds a new version
of each stored call that moved up. The newest version of a call holds, so other
containers' rows stay as they are, and a repeated batch replaces only what it
wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runscope.operators.ordered import start_order
from runscope.operators.running import positions
from runscope.session import scratch_scope
from runscope.sources.tables import valid
from runscope.streaming.ingest import BATCH_COLUMN, ROCKSDB_PROVIDER, append_batch, landed_runs, read_stored

# Containers are dealt to this many folders; a batch opens only those of its own.
FOLDERS = 256
_CALL = "record_id long, uuid string, start_time long, file_path string, reported_new_container int"


def _newest(calls: DataFrame) -> DataFrame:
    """Each call as its last version states it."""
    rest = [c for c in calls.columns if c not in ("record_id", BATCH_COLUMN)]
    newest = calls.groupBy("record_id").agg(F.max_by(F.struct(*rest), BATCH_COLUMN).alias("call"))
    return newest.select("record_id", "call.*")


def renumbered(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """The landed calls and the stored ones that they move, with `invocation`,
    their number in their container.

    Only stored calls after a container's earliest landed one can move; those
    before it are counted."""
    order = F.struct(*(c.alias(f"o{k}") for k, c in enumerate(start_order())))
    first = landed.groupBy("uuid").agg(F.min(order).alias("first"))
    met = stored.join(first, "uuid").withColumn("later", order > F.col("first"))
    before = met.where("not later").groupBy("uuid").agg(F.max("invocation").alias("before"))
    later = met.where("later").drop("first", "later").withColumnRenamed("invocation", "was")
    calls = landed.withColumn("was", F.lit(None).cast("long")).unionByName(later.select(*landed.columns, "was"))
    placed = positions(calls, ["uuid"], start_order(), "place").join(before, "uuid", "left")
    number = F.col("place") + F.coalesce("before", F.lit(0))
    return placed.withColumn("invocation", number).where(~F.col("was").eqNullSafe(F.col("invocation"))).select(*landed.columns, "invocation")


def add_batch(batch: DataFrame, batch_id: int, work: str) -> None:
    """Stores the landed calls of a batch and new numbers of those they move."""
    spark = batch.sparkSession
    folder = F.pmod(F.xxhash64("uuid"), F.lit(FOLDERS)).cast("int")
    landed = batch.persist()
    try:
        with scratch_scope(spark):
            stored = read_stored(spark, f"{work}/calls")
            if stored is None:
                stored = spark.createDataFrame([], f"{_CALL}, invocation long")
            else:
                opened = [r[0] for r in landed.select(folder).distinct().collect()]
                mine = stored.where(F.col("folder").isin(opened) & (F.col(BATCH_COLUMN) < batch_id))
                stored = _newest(mine.join(landed.select("uuid").distinct(), "uuid", "left_semi").drop("folder"))
            changed = renumbered(landed, stored).withColumn("folder", folder)
            # Sorted over tasks by folder, so a batch adds few files, and a busy container's calls still go to several tasks.
            append_batch(changed.repartitionByRange("folder", "record_id"), f"{work}/calls", batch_id, ["folder"])
    finally:
        landed.unpersist()


def start_cold_starts(spark: SparkSession, landing: str, work: str, *, fmt: str = "parquet", max_files: int | None = 1000, available_now: bool = True) -> StreamingQuery:
    """Starts the stream over result files under `landing`. Progress and results
    are kept under `work`; files delivered twice change nothing, and no call is
    too late to count. Runs without a container play no part."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    runs = valid(landed_runs(spark, landing, fmt, max_files)).where("uuid is not null")
    calls = runs.select("record_id", "uuid", "start_time", "file_path", F.col("new_container").alias("reported_new_container")).dropDuplicates(["record_id"])
    writer = calls.writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, work)).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_cold_starts(spark: SparkSession, work: str) -> DataFrame:
    """Every call landed so far: its number in its container, whether it was the
    cold start, and what the probe itself reported."""
    calls = read_stored(spark, f"{work}/calls")
    if calls is None:
        calls = spark.createDataFrame([], f"{_CALL}, invocation long, folder int, {BATCH_COLUMN} long")
    cold = (F.col("invocation") == 1).cast("int").alias("new_container")
    return _newest(calls).select("record_id", "uuid", "invocation", cold, "reported_new_container")
