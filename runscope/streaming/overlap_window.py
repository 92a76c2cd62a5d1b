"""Runtime overlap kept current while results land, however late.

Two tables only ever grow. `intervals` holds every landed run, indexed by time;
`shared` holds how much running time a batch added to a run. A batch reads the
intervals near its own runs, sweeps over those and its own, and adds a row for
each run whose time one of its runs touches. Nothing stored is written again,
so the sum of a run's rows is its overlap after any order of batches.

The index: a run belongs to the first level whose slots are as long as it is
(2^20 ms, then 32 times as much for each level), and to the slot it starts in.
It can only meet runs that touch this slot or the next one. Runs of 128 slots
share a folder, so a batch opens no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runscope.functions.numeric import half_even_ratio
from runscope.operators.overlap import shared_time
from runscope.session import scratch_scope
from runscope.sources.tables import valid
from runscope.streaming.ingest import BATCH_COLUMN, ROCKSDB_PROVIDER, append_batch, landed_runs, read_stored

FIRST_BITS, LEVEL_BITS, LEVELS, FOLDER_BITS = 20, 5, 9, 7
_INTERVAL = "record_id long, function_name string, start_time long, end_time long, slot long, level int, folder long, ingest_batch long"


def _slot(time: Column, level: Column) -> Column:
    return F.call_function("shiftright", time, F.lit(FIRST_BITS) + level * LEVEL_BITS)


def indexed(runs: DataFrame) -> DataFrame:
    """Runs with their `level`, `slot` and `folder`. Runs of unknown, zero or
    negative length meet no others and have level -1."""
    length = F.col("end_time") - F.col("start_time")
    level = F.lit(LEVELS)
    for k in reversed(range(LEVELS)):
        level = F.when(length <= 1 << (FIRST_BITS + k * LEVEL_BITS), F.lit(k)).otherwise(level)
    level = F.when(length > 0, level).otherwise(-1)
    slot = F.when(F.col("level") >= 0, _slot(F.col("start_time"), F.col("level"))).otherwise(0)
    return runs.withColumn("level", level).withColumn("slot", slot).withColumn("folder", F.call_function("shiftright", F.col("slot"), F.lit(FOLDER_BITS)))


def near(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """The stored runs that may meet a landed one of their function."""
    # One row for each folder; times outside of what is stored need no look.
    kept = stored.where("level >= 0").groupBy("level", "folder").agg(F.min("slot").alias("a"), F.max("slot").alias("b")).groupBy("level").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    first, last = _slot(F.col("start_time"), F.col("k")) - 1, _slot(F.col("end_time"), F.col("k"))
    spans = landed.where("level >= 0").join(F.broadcast(kept.withColumnRenamed("level", "k")), (last >= F.col("a")) & (first <= F.col("b")))
    slots = spans.select("function_name", F.col("k").alias("level"), F.explode(F.sequence(F.greatest(first, "a"), F.least(last, "b"))).alias("slot")).distinct().persist()
    try:
        folders = slots.select("level", F.call_function("shiftright", F.col("slot"), F.lit(FOLDER_BITS)).alias("folder")).distinct().collect()
        opened = F.lit(False)
        for level in {r.level for r in folders}:
            opened |= (F.col("level") == level) & F.col("folder").isin([r.folder for r in folders if r.level == level])
        same = [stored[c].eqNullSafe(slots[c]) for c in ("function_name", "level", "slot")]
        return stored.where(opened).join(slots, same[0] & same[1] & same[2], "left_semi")
    finally:
        slots.unpersist()


def add_batch(batch: DataFrame, batch_id: int, work: str) -> None:
    """Stores the landed runs of a batch and the time they share with others.
    A repeated batch replaces what it wrote before."""
    spark = batch.sparkSession
    with scratch_scope(spark):
        landed = indexed(batch).persist()
        before = read_stored(spark, f"{work}/intervals")
        timed = landed.where("level >= 0").select("record_id", "function_name", "start_time", "end_time", F.lit(True).alias("new"))
        if before is not None:
            before = before.where(F.col(BATCH_COLUMN) < batch_id)
            timed = timed.unionByName(near(before, landed).select("record_id", "function_name", "start_time", "end_time", F.lit(False).alias("new")))
        added = shared_time(timed, F.col("new"), ["function_name"]).where("shared > 0")
        append_batch(added, f"{work}/shared", batch_id, [])
        # What a retry compares with are earlier batches, so the order of the two writes is free.
        append_batch(landed, f"{work}/intervals", batch_id, ["level", "folder"])
        landed.unpersist()


def start_overlap_window(spark: SparkSession, landing: str, work: str, *, fmt: str = "parquet", max_files: int | None = 1000, available_now: bool = True) -> StreamingQuery:
    """Starts the stream over result files under `landing`. Progress and results
    are kept under `work`; files delivered twice change nothing."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    runs = valid(landed_runs(spark, landing, fmt, max_files)).select("record_id", "function_name", "start_time", "end_time").dropDuplicates(["record_id"])
    writer = runs.writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, work)).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_overlap(spark: SparkSession, work: str) -> DataFrame:
    """Every run landed so far: `record_id`, `function_name` and `runtime_overlap`,
    the time other runs of its function shared with it over its length."""
    runs = read_stored(spark, f"{work}/intervals")
    if runs is None:
        runs = spark.createDataFrame([], _INTERVAL)
    shared = read_stored(spark, f"{work}/shared")
    if shared is None:
        shared = spark.createDataFrame([], "record_id long, shared decimal(38,0)")
    total = shared.groupBy("record_id").agg(F.sum("shared").alias("shared"))
    length = F.when(F.col("level") >= 0, F.col("end_time") - F.col("start_time")).otherwise(1)
    ratio = half_even_ratio(F.coalesce("shared", F.lit(0)), length)
    return runs.join(total, "record_id", "left").select("record_id", "function_name", ratio.alias("runtime_overlap"))
