"""Reports kept current while run results land.

The per-CPU-type report is maintained incrementally: each batch stores the
cumulative sums per CPU type (the newest earlier version plus its new runs)
and its new (CPU type, host) pairs, both under its batch id so a retried batch
replaces its own rows. The report is a small aggregate over the newest
version and the host pairs, rewritten after every batch.

The full run report includes overlap, which a late run changes for runs that
already landed; after each batch it is recomputed in batch over the stored
runs and rewritten.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runscope.functions.numeric import DEC2, exact_mean, hundredths
from runscope.operators.purge import purge, purge_flags
from runscope.plans.report import STANDARD_SPEC, ReportSpec, needed_columns, prepare_runs
from runscope.streaming.ingest import (
    BATCH_COLUMN,
    append_batch,
    read_ingested,
    read_stored,
    start_ingest,
    stored_before,
)
from runscope.sources.tables import valid


PARTIALS_SCHEMA = (
    "cpu_type string, uses bigint, rt_sum decimal(38,0), rt_n bigint, rtt_sum decimal(38,0), rtt_n bigint,"
    " new_sum bigint"
)


def cpu_partials(added: DataFrame) -> DataFrame:
    """Per CPU type: partial sums of one batch's new valid runs."""
    r = valid(added)
    rt, rtt = hundredths("runtime"), hundredths("round_trip_time")
    return r.groupBy("cpu_type").agg(
        F.count(F.lit(1)).alias("uses"),
        F.sum(rt).alias("rt_sum"),
        F.count(rt).alias("rt_n"),
        F.sum(rtt).alias("rtt_sum"),
        F.count(rtt).alias("rtt_n"),
        F.sum("new_container").cast("long").alias("new_sum"),
    )


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest batch version of a versioned table (the newest
    before `before` when given), or None when there is none."""
    stored = read_stored(spark, table)
    if stored is None:
        return None
    if before is not None:
        stored = stored.filter(F.col(BATCH_COLUMN) < before)
    newest = stored.agg(F.max(BATCH_COLUMN)).first()[0]
    return None if newest is None else stored.filter(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def update_cpu_state(added: DataFrame, batch_id: int, state: str) -> None:
    """Stores the cumulative per-CPU-type sums after this batch as version
    `batch_id` (newest earlier version plus this batch's runs), so the report
    reads one small version instead of every batch's rows, and a retried batch
    rebuilds the same version."""
    spark = added.sparkSession
    delta = cpu_partials(added)
    previous = latest_version(spark, f"{state}/partials", before=batch_id)
    both = delta if previous is None else previous.unionByName(delta)
    cumulative = both.groupBy("cpu_type").agg(
        *[F.sum(c).alias(c) for c in ("uses", "rt_sum", "rt_n", "rtt_sum", "rtt_n", "new_sum")]
    )
    append_batch(cumulative, f"{state}/partials", batch_id, [])
    pairs = valid(added).filter(F.col("vm_uptime").isNotNull()).select("cpu_type", "vm_uptime").distinct()
    seen = stored_before(spark, f"{state}/hosts", batch_id, ["cpu_type", "vm_uptime"])
    if seen is not None:
        # One row per (CPU type, host) ever seen: small, and null-safe on the type.
        pairs = pairs.join(seen, [pairs.cpu_type.eqNullSafe(seen.cpu_type), pairs.vm_uptime == seen.vm_uptime],
                           "left_anti")
    append_batch(pairs, f"{state}/hosts", batch_id, [])


def cpu_report_from_state(spark: SparkSession, state: str) -> DataFrame:
    """The per-CPU-type report from the stored partial sums and host pairs."""
    parts = latest_version(spark, f"{state}/partials")
    hosts = read_stored(spark, f"{state}/hosts")
    if parts is None:
        parts = spark.createDataFrame([], PARTIALS_SCHEMA)
    if hosts is None:
        hosts = spark.createDataFrame([], "cpu_type string, vm_uptime bigint")
    parts = parts.groupBy("cpu_type").agg(
        F.sum("uses").alias("uses"),
        F.sum("rt_sum").alias("rt_sum"),
        F.sum("rt_n").alias("rt_n"),
        F.sum("rtt_sum").alias("rtt_sum"),
        F.sum("rtt_n").alias("rtt_n"),
        F.sum("new_sum").alias("sum_new_container"),
    )
    hosts = hosts.groupBy("cpu_type").agg(F.count(F.lit(1)).alias("hosts"))
    out = parts.join(hosts, parts.cpu_type.eqNullSafe(hosts.cpu_type), "left").drop(hosts.cpu_type)
    return out.select(
        "cpu_type",
        F.col("uses").cast("long").alias("uses"),
        exact_mean(F.col("rt_sum"), F.col("rt_n")).cast(DEC2).alias("avg_runtime"),
        exact_mean(F.col("rtt_sum"), F.col("rtt_n")).cast(DEC2).alias("avg_round_trip_time"),
        F.col("sum_new_container").cast("long").alias("sum_new_container"),
        F.coalesce("hosts", F.lit(0)).cast("long").alias("hosts"),
    )


def start_group_report(spark: SparkSession, landing: str, work: str, *, fmt: str = "parquet",
                       max_files: int | None = 1000, available_now: bool = True) -> StreamingQuery:
    """Ingests landing results into `work/runs` and keeps `work/report`
    (per CPU type) current after each batch."""
    state, report = f"{work}/state", f"{work}/report"

    def after(added: DataFrame, batch_id: int) -> None:
        update_cpu_state(added, batch_id, state)
        cpu_report_from_state(added.sparkSession, state).write.mode("overwrite").parquet(report)

    return start_ingest(spark, landing, f"{work}/runs", f"{work}/checkpoint", fmt=fmt, max_files=max_files,
                        available_now=available_now, after_batch=after)


def overlap_key(spec: ReportSpec) -> F.Column:
    """The overlap key as partition text, never null or empty: partition names
    can't tell those two apart. Without an overlap filter all runs share one key."""
    if not spec.overlap_filter:
        return F.lit("all")
    return F.coalesce(F.concat(F.lit("key "), F.col(spec.overlap_filter).cast("string")), F.lit("none"))


# Parts that the runs of one overlap key are dealt into when they are looked up.
KEY_PARTS = 256


def runs_of_keys(stored: DataFrame, keys: DataFrame, spec: ReportSpec) -> DataFrame:
    """The stored runs whose overlap key is in the column `_key` of `keys`.

    One function may have most of the runs, so the join deals each key's runs
    into parts by record id instead of gathering them in one task."""
    parts = keys.select("_key", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))).alias("_part"))
    keyed = stored.withColumns({"_key": overlap_key(spec), "_part": F.pmod(F.hash("record_id"), F.lit(KEY_PARTS))})
    return keyed.join(parts, ["_key", "_part"], "left_semi").drop("_key", "_part")


def report_partials(runs: DataFrame, spec: ReportSpec) -> DataFrame:
    """Per (overlap key value, group column, group value): partial sums of the
    report's aggregates over valid runs, from which the report is a plain sum."""
    r = prepare_runs(runs, spec, needed_columns(replace(spec, output_raw_of_group=()), runs.columns))
    flagged = purge_flags(r, spec.invalidators, spec.remove_duplicate_containers)
    kept = purge(flagged).withColumn("_key", overlap_key(spec))
    tagged = kept.select(
        "_key",
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("group_column"), F.col(g).cast("string").alias("group_value"))
            for g in spec.output_groups
        ])).alias("_g"),
        *[F.col(c) for c in dict.fromkeys([*spec.averages, *spec.show_as_sum, *spec.show_as_list])],
    ).select("_key", "_g.*", *[c for c in dict.fromkeys([*spec.averages, *spec.show_as_sum, *spec.show_as_list])])
    aggs = [F.count(F.lit(1)).alias("uses")]
    for c in spec.averages:
        aggs += [F.sum(hundredths(c)).alias(f"s_{c}"), F.count(hundredths(c)).alias(f"n_{c}")]
    aggs += [F.sum(c).cast("long").alias(f"sum_{c}") for c in spec.show_as_sum]
    aggs += [F.collect_set(c).alias(f"set_{c}") for c in spec.show_as_list]
    partials = tagged.groupBy("_key", "group_column", "group_value").agg(*aggs)
    # One marker row per key present, so that rewriting a key's partition
    # also clears it when none of its runs survives the purge.
    markers = valid(runs).select(overlap_key(spec).alias("_key")).distinct()
    return partials.unionByName(markers, allowMissingColumns=True)


def report_from_partials(partials: DataFrame, spec: ReportSpec) -> DataFrame:
    """The group report as sums over the per-key partials."""
    aggs = [F.sum("uses").cast("long").alias("uses")]
    for c in spec.averages:
        aggs += [F.sum(f"s_{c}").alias(f"s_{c}"), F.sum(f"n_{c}").alias(f"n_{c}")]
    aggs += [F.sum(f"sum_{c}").cast("long").alias(f"sum_{c}") for c in spec.show_as_sum]
    aggs += [F.array_distinct(F.flatten(F.collect_list(f"set_{c}"))).alias(f"set_{c}") for c in spec.show_as_list]
    g = partials.filter(F.col("group_column").isNotNull()).groupBy("group_column", "group_value").agg(*aggs)
    return g.select(
        "group_column",
        "group_value",
        "uses",
        *[exact_mean(F.col(f"s_{c}"), F.col(f"n_{c}")).cast(DEC2).alias(f"avg_{c}") for c in spec.averages],
        *[f"sum_{c}" for c in spec.show_as_sum],
        *[
            F.array_join(F.transform(F.sort_array(F.col(f"set_{c}")), lambda x: x.cast("string")), "; ").alias(name)
            for c, name in spec.show_as_list.items()
        ],
    )


def start_run_report(spark: SparkSession, landing: str, work: str, spec: ReportSpec = STANDARD_SPEC, *,
                     fmt: str = "parquet", max_files: int | None = 1000,
                     available_now: bool = True) -> StreamingQuery:
    """Ingests landing results and keeps the full run report (overlap
    included) current.

    Overlap only involves runs with the same overlap key (the function), so a
    batch changes the results of the keys its new runs carry and no others.
    After each batch those keys' runs are read back, their overlap and group
    partials recomputed and written over their partitions of the partials
    table; the report is then a small sum over all partials. The work per
    batch grows with the runs of the keys it touches, not with the table."""
    runs_table, partials, report = f"{work}/runs", f"{work}/partials", f"{work}/report"

    def after(added: DataFrame, batch_id: int) -> None:
        spark_ = added.sparkSession
        touched = valid(added).select(overlap_key(spec).alias("_key")).distinct()
        affected = runs_of_keys(read_ingested(spark_, runs_table), touched, spec)
        (
            report_partials(affected, spec)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_key")
            .parquet(partials)
        )
        stored_partials = read_stored(spark_, partials)
        if stored_partials is not None:
            report_from_partials(stored_partials, spec).write.mode("overwrite").parquet(report)

    return start_ingest(spark, landing, runs_table, f"{work}/checkpoint", fmt=fmt, max_files=max_files,
                        available_now=available_now, after_batch=after)
