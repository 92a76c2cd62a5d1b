"""Reports over stored run records.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. "Runs" are records of calls that returned a
probe result (non-null version), one per record id, since result files can be
pulled twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.functions.dialects import normalized_metrics
from runscope.functions.json_maps import json_object_map, overlay
from runscope.functions.labels import all_runs, cpu_label, endpoint_label, host_tag
from runscope.functions.numeric import DEC2, avg_exact, is_number_text, latency
from runscope.functions.numeric import exact as exact_value
from runscope.operators import analysis, infrastructure as infra
from runscope.operators.firsts import first_by_order
from runscope.operators.grouping import MISSING_SENTINEL, value_list
from runscope.operators.ordered import cold_starts as cold_start_sequence
from runscope.operators.ordered import container_lifetime as lifetime
from runscope.operators.ordered import first_calls
from runscope.operators.ordered import raw_by_group as ranked_by_group
from runscope.operators.overlap import concurrency_peak as peak_concurrency
from runscope.operators.overlap import runtime_overlap
from runscope.operators.pipelines import chain_summary, stage_inputs as rebuild_stage_inputs
from runscope.operators.pipelines import stage_inputs_by_rules
from runscope.operators.pipelines import stage_running_totals as running_totals
from runscope.operators.purge import purge, purge_flags
from runscope.operators.purge import report_counts as footer_counts
from runscope.operators.scaling import bursts, calls_after_rest, host_contention
from runscope.operators.tenancy import tenancy as host_tenancy
from runscope.session import scratch_scope
from runscope.sources.tables import distinct_records, records, run_records, runs, valid

# Experiments the standard reports refer to.
BASELINE_EXPERIMENT = "exp_baseline"
MEMORY_SWEEP_EXPERIMENT = "exp_mem_sweep"
PIPELINE_EXPERIMENT = "exp_pipeline_chain"
COLD_PROBE_EXPERIMENT = "exp_cold_probe"
# Sweep iterations before this 0-based index warm the functions up and are skipped.
WARMUP_BUFFER = 1
# Reference instant for host uptime: 2026-02-01 00:00 UTC, epoch seconds.
UPTIME_AS_OF = 1769904000
# Invalidators of the standard purge: column -> value, compared as text.
STANDARD_INVALIDATORS = {"lang": "bash", "function_memory": "128"}

RECORD_COLUMNS = [
    "record_id", "experiment", "file_path", "lang", "version", "platform", "endpoint", "function_name",
    "function_memory", "function_region", "iteration", "run_id", "thread_id", "pipeline_stage", "uuid",
    "container_id", "vm_id", "vm_uptime", "new_container", "cpu_type", "cpu_model", "cpu_cores", "start_time",
    "end_time", "runtime", "round_trip_time", "framework_runtime", "user_runtime", "payload", "error",
    "landed_at", "metrics", "attrs",
]


# ---- record level -------------------------------------------------------------


def valid_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Records of calls that returned a probe result."""
    return runs(spark, folder, ["experiment", "version"]).select("record_id", "experiment", "version")


def label_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The labels every run carries in reports."""
    r = runs(spark, folder, ["cpu_type", "cpu_model", "endpoint", "platform"])
    return r.select("record_id", all_runs().alias("z_all"), cpu_label().alias("cpu_label"),
                    endpoint_label().alias("endpoint_label"))


def with_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip minus truncated runtime, per run."""
    r = runs(spark, folder, ["round_trip_time", "runtime"])
    return r.select("record_id", latency().alias("latency"))


def normalize_dialects(spark: SparkSession, folder: str) -> DataFrame:
    """CPU and memory counters of every record in one schema, in ms."""
    r = records(spark, folder, ["metrics"])
    return r.select("record_id", *[e.alias(n) for n, e in normalized_metrics().items()])


def merge_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Input payload overlaid by returned attributes, per record."""
    r = records(spark, folder, ["payload", "attrs"])
    empty = F.create_map().cast("map<string,string>")
    layer1 = F.coalesce(json_object_map(F.col("payload")), empty)
    layer2 = F.coalesce(F.col("attrs"), empty)
    return r.select("record_id", overlay(layer1, layer2).alias("merged"))


def align_schema(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    """Every record with one column per metric key found in any record; a key
    a record lacks is null (or, with `compat`, the older reports' sentinel).

    The key list is schema: it is found with a distributed distinct and only
    the distinct keys reach the driver. Keys that differ only in case (Spark
    names are case-insensitive) get a numbered suffix."""
    r = records(spark, folder, ["metrics"])
    keys = sorted(row[0] for row in r.select(F.explode(F.map_keys("metrics"))).distinct().collect())
    seen: dict[str, int] = {}
    cols = []
    for k in keys:
        n = seen.get(k.lower(), 0)
        seen[k.lower()] = n + 1
        name = k if n == 0 else f"{k}_{n + 1}"
        value = F.col("metrics").getItem(k)
        if compat:
            value = F.coalesce(value, F.lit(str(MISSING_SENTINEL)))
        cols.append(value.alias(name))
    return r.select("record_id", *cols)


def load_experiment(spark: SparkSession, folder: str, experiment: str = MEMORY_SWEEP_EXPERIMENT,
                    tags: dict[str, str] | None = None) -> DataFrame:
    """One experiment's records stamped with constant tags that overwrite fields."""
    tags = {"platform": "lab-sweep", "campaign": "jan"} if tags is None else tags
    r = records(spark, folder, ["experiment", "function_name", "function_memory", "runtime", "platform"],
                where=F.col("experiment") == experiment)
    return r.withColumns({k: F.lit(v) for k, v in tags.items()}).select(
        "record_id", "experiment", "function_name", "function_memory", "runtime", "platform",
        *[k for k in tags if k not in r.columns],
    )


def union_experiments(spark: SparkSession, folder: str,
                      experiments: tuple[str, ...] = (BASELINE_EXPERIMENT, COLD_PROBE_EXPERIMENT)) -> DataFrame:
    """Runs of several experiments pooled into one run set. Here all come from
    one table, so one scan with the experiments pushed to it does it; runs
    stored apart are pooled with `operators.combine.union_experiments`."""
    r = runs(spark, folder, ["experiment", "uuid", "runtime"], where=F.col("experiment").isin(list(experiments)))
    return r.select("record_id", "experiment", "uuid", "runtime")


def experiment_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Experiments found under the result folders, with size and landing span."""
    df = run_records(spark, folder).select("record_id", "file_path", "version", "function_name", "landed_at")
    df = df.withColumn("experiment", F.regexp_replace(F.split_part("file_path", F.lit("/"), F.lit(2)), "-", "_"))
    per_record = df.groupBy("experiment", "record_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("version").isNotNull()).alias("_valid"),
        F.first("function_name", ignorenulls=True).alias("function_name"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    return per_record.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("_valid").alias("valid_files"),
        F.count_distinct("function_name").alias("functions"),
        F.min("_first").alias("first_landed"),
        F.max("_last").alias("last_landed"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def late_landing_report(spark: SparkSession, folder: str, late_ms: int = 3_600_000) -> DataFrame:
    """How long after a run ends its result lands, per experiment."""
    r = records(spark, folder, ["experiment", "end_time", "landed_at"]).filter(F.col("end_time").isNotNull())
    delay = F.unix_millis("landed_at") - F.col("end_time")
    r = r.withColumn("delay_ms", delay)
    return r.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("delay_ms") > late_ms).alias("late_runs"),
        (F.count_if(F.col("delay_ms") > late_ms) / F.count(F.lit(1))).alias("late_share"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.avg("delay_ms").alias("avg_delay_ms"),
    )


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Probe errors by platform and kind (text before the first ':')."""
    r = records(spark, folder, ["platform", "error", "version"]).filter(F.col("error").isNotNull())
    kind = F.trim(F.split_part("error", F.lit(":"), F.lit(1)))
    return r.groupBy("platform", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("version").isNull()).alias("failed_runs")
    )


def metric_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and metric key: values missing, unparseable or decimal."""
    r = records(spark, folder, ["lang", "metrics"])
    kv = r.select("lang", F.explode("metrics").alias("key", "value"))
    t = F.trim(F.col("value"))
    empty = F.coalesce(t == "", F.lit(False)) | F.col("value").isNull()
    number = is_number_text(F.col("value"))
    unparseable = ~empty & ~F.coalesce(number, F.lit(False))
    decimal_form = F.coalesce(number, F.lit(False)) & t.contains(".")
    g = kv.groupBy("lang", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(empty).alias("empty"),
        F.count_if(unparseable).alias("unparseable"),
        F.count_if(decimal_form).alias("decimal_form"),
    )
    return g.withColumn("numeric", F.col("rows") - F.col("empty") - F.col("unparseable"))


def approx_distinct_containers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct containers per experiment and function, estimated with HyperLogLog++."""
    r = records(spark, folder, ["experiment", "function_name", "uuid"])
    return r.groupBy("experiment", "function_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.approx_count_distinct("uuid", rsd).cast("long").alias("containers_estimate"),
    )


# ---- overlap and report --------------------------------------------------------


def runtime_overlap_by_function(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each run's time that other runs of its function ran alongside it."""
    r = runs(spark, folder, ["function_name", "start_time", "end_time"])
    return runtime_overlap(r, ["function_name"]).select("record_id", "function_name", "runtime_overlap")


def runtime_overlap_all(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each run's time that any other run ran alongside it."""
    r = runs(spark, folder, ["start_time", "end_time"])
    return runtime_overlap(r, []).select("record_id", "runtime_overlap")


def concurrency_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Most runs of each function active at one instant, and when first reached."""
    r = runs(spark, folder, ["function_name", "start_time", "end_time"])
    return peak_concurrency(r, ["function_name"])


def cpu_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per CPU label: runs, cold starts, hosts used, mean runtime and latency."""
    r = runs(spark, folder, ["cpu_type", "cpu_model", "new_container", "runtime", "round_trip_time", "vm_uptime"])
    r = r.withColumn("cpu_label", cpu_label()).withColumn("latency", latency())
    return r.groupBy("cpu_label").agg(
        F.count(F.lit(1)).alias("uses"),
        F.sum("new_container").cast("long").alias("cold_starts"),
        avg_exact("runtime").cast(DEC2).alias("avg_runtime"),
        avg_exact("latency").cast(DEC2).alias("avg_latency"),
        value_list("vm_uptime").alias("vm_uptime_list"),
    )


def purge_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs left after the standard invalidators and the repeated-container rule."""
    r = runs(spark, folder, ["uuid", "function_memory", "lang", "end_time", "file_path"])
    return purge(purge_flags(r, STANDARD_INVALIDATORS)).select("record_id", "uuid", "function_memory", "lang")


def report_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Footer counts of the standard purge."""
    r = runs(spark, folder, ["uuid", "function_memory", "lang", "end_time", "file_path", "cpu_type", "platform"])
    return footer_counts(purge_flags(r, STANDARD_INVALIDATORS), ["cpu_type", "function_memory", "platform"])


def raw_by_group(spark: SparkSession, folder: str, key: str = "function_memory") -> DataFrame:
    """Runs listed under each key value in arrival order."""
    r = runs(spark, folder, [key, "runtime", "end_time", "file_path"])
    ranked = ranked_by_group(r, key)
    return ranked.select(key, F.col("position").cast("int").alias("position"), "record_id", "runtime")


# ---- containers, hosts and CPUs -------------------------------------------------

INFRA_COLUMNS = ["uuid", "vm_uptime", "cpu_type", "runtime", "round_trip_time", "end_time", "file_path"]


def first_run_per_container(spark: SparkSession, folder: str) -> DataFrame:
    """Each container's first run in arrival order, and its uses."""
    r = runs(spark, folder, ["uuid", "end_time", "file_path"]).filter(F.col("uuid").isNotNull())
    return first_by_order(r, ["uuid"], ["record_id"]).select(
        "uuid", F.col("first_record_id").alias("record_id"), F.col("uses").cast("long").alias("uses")
    )


def containers_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Containers each host carried, counted on the host where first seen."""
    return infra.containers_per_host(runs(spark, folder, INFRA_COLUMNS))


def container_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per container: first host and CPU, uses, times and deviation of uses."""
    return infra.container_summary(runs(spark, folder, INFRA_COLUMNS))


def host_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: CPU, uptime, runs, containers, times and mean CPU steal."""
    r = runs(spark, folder, [*INFRA_COLUMNS, "metrics"])
    r = r.withColumn("cpu_steal_ms", normalized_metrics()["cpu_steal_ms"])
    return infra.host_summary(r, UPTIME_AS_OF)


def cpu_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per CPU type: runs, total runtime, mean times and hosts."""
    return infra.cpu_summary(runs(spark, folder, INFRA_COLUMNS))


def cpu_tenancy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts grouped by CPU type and number of runs served."""
    return infra.cpu_tenancy_summary(runs(spark, folder, INFRA_COLUMNS))


def load_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of runs over containers and over hosts."""
    return infra.load_balance(runs(spark, folder, ["uuid", "vm_uptime"]))


def estimate_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Billed cost per function and memory size."""
    r = runs(spark, folder, ["function_name", "function_memory", "runtime"])
    return infra.estimate_cost(r)


def infrastructure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment: containers, cold starts, reuse from the baseline, times, spread, cost."""
    r = runs(spark, folder, ["experiment", "uuid", "vm_uptime", "new_container", "runtime", "round_trip_time"])
    return infra.infrastructure_report(r, BASELINE_EXPERIMENT)


def container_reuse_between_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """For every ordered pair of experiments: containers and hosts reused."""
    return infra.experiment_reuse(runs(spark, folder, ["experiment", "uuid", "vm_uptime"]))


def tenancy(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per host, labelled with the host's first CPU type."""
    r = runs(spark, folder, ["vm_id", "cpu_type", "end_time", "file_path"])
    return host_tenancy(r, "vm_id").select("record_id", "vm_id", "tenants", "z_tenancy")


def tenancy_per_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Tenancy counted per host and iteration."""
    r = runs(spark, folder, ["vm_id", "iteration", "cpu_type", "end_time", "file_path"])
    return host_tenancy(r, host_tag("vm_id", "iteration"), "vm_iteration").select(
        "record_id", "vm_iteration", "tenants", "z_tenancy"
    )


def cold_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Each container's calls numbered, the first marked as the cold start."""
    r = runs(spark, folder, ["uuid", "start_time", "file_path", "new_container"])
    seq = cold_start_sequence(r.withColumnRenamed("new_container", "reported_new_container"))
    return seq.select("record_id", "uuid", "invocation", "new_container", "reported_new_container")


def container_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Per container: first and last activity, uses, longest idle gap, experiments."""
    r = runs(spark, folder, ["uuid", "start_time", "end_time", "file_path", "experiment"])
    return lifetime(r)


def cold_start_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Extra latency of cold calls over warm calls per function and memory size."""
    r = runs(spark, folder, ["uuid", "start_time", "file_path", "function_name", "function_memory",
                             "runtime", "round_trip_time"])
    seq = first_calls(r).withColumn("latency", latency())
    cold = F.col("new_container") == 1
    g = seq.groupBy("function_name", "function_memory").agg(
        F.count_if(cold).alias("cold_runs"),
        F.count_if(~cold).alias("warm_runs"),
        infra.mean(F.when(cold, F.col("latency"))).alias("avg_cold_latency"),
        infra.mean(F.when(~cold, F.col("latency"))).alias("avg_warm_latency"),
    )
    return g.withColumn("penalty", F.col("avg_cold_latency") - F.col("avg_warm_latency"))


# ---- pipelines and sweeps ----------------------------------------------------------

PIPELINE_TOTALS = {"runtime_pipeline": "runtime", "round_trip_pipeline": "round_trip_time"}


def _pipeline_runs(spark: SparkSession, folder: str, extra: list[str]) -> DataFrame:
    where = (F.col("experiment") == PIPELINE_EXPERIMENT) & F.col("pipeline_stage").isNotNull()
    return runs(spark, folder, ["experiment", "iteration", "run_id", "thread_id", "pipeline_stage", "file_path", *extra],
                where=where)


def stage_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of runtime and round trip along each pipeline chain."""
    r = _pipeline_runs(spark, folder, ["runtime", "round_trip_time"])
    return running_totals(r, PIPELINE_TOTALS).select(
        "record_id", "pipeline_stage", "runtime_pipeline", "round_trip_pipeline"
    )


def chain_stage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain: stages and end-to-end totals of runtime and round trip."""
    r = _pipeline_runs(spark, folder, ["runtime", "round_trip_time"])
    s = chain_summary(running_totals(r, PIPELINE_TOTALS), PIPELINE_TOTALS)
    return s.select(
        "iteration", "run_id", "thread_id", "stages", "first_stage", "last_stage",
        F.col("runtime_pipeline").alias("runtime_total"), F.col("round_trip_pipeline").alias("round_trip_total"),
    )


def stage_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The input each pipeline stage received."""
    r = _pipeline_runs(spark, folder, ["payload", "attrs"])
    return rebuild_stage_inputs(r, {"message": "name"}).select("record_id", "stage_input")


# What each pipeline stage does with the outputs of the one before: renames in
# order, None to drop a key.
STAGE_RULES = {
    1: (("message", "name"), ("next_size", "message")),
    2: (("message", "name"), ("next_size", None)),
    3: (("next_size", "name"), ("message", "name")),
}


def stage_input_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The input each pipeline stage received, by the renames of its stage."""
    r = _pipeline_runs(spark, folder, ["payload", "attrs"])
    return stage_inputs_by_rules(r, STAGE_RULES).select("record_id", "pipeline_stage", "stage_input")


def runtime_variance_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each function's runtime variance comes from CPU type, from
    the runs that share a host, and from new containers, each by itself."""
    r = runs(spark, folder, ["function_name", "function_memory", "runtime", "cpu_type", "vm_id", "new_container"])
    hosts = r.where("vm_id is not null").groupBy(F.col("vm_id").alias("_host")).agg(F.count("*").alias("tenants"))
    shared = r.join(hosts, F.col("vm_id") == F.col("_host"), "left").where("function_name is not null")
    return analysis.variance_shares(shared, ["function_name", "function_memory"], "runtime", ["cpu_type", "tenants", "new_container"])


def _sweep_runs(spark: SparkSession, folder: str, extra: list[str]) -> DataFrame:
    where = (F.col("experiment") == MEMORY_SWEEP_EXPERIMENT) & (F.col("iteration") >= WARMUP_BUFFER)
    return runs(spark, folder, ["experiment", "iteration", *extra], where=where)


def combine_iterations(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep iterations after the warm-up, with hosts tagged per iteration."""
    r = _sweep_runs(spark, folder, ["function_memory", "vm_id"])
    return r.select("record_id", "function_memory", "iteration", host_tag("vm_id", "iteration").alias("vm_iteration"))


def memory_sweep_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean runtime and CPU time per function and memory size, with speed-up."""
    r = _sweep_runs(spark, folder, ["function_name", "function_memory", "runtime", "metrics"])
    m = normalized_metrics()
    r = r.withColumns({"u": m["cpu_user_ms"], "k": m["cpu_kernel_ms"], "i": m["cpu_idle_ms"]})
    prof = r.groupBy("function_name", "function_memory").agg(
        F.count(F.lit(1)).alias("uses"),
        F.avg("runtime").alias("avg_runtime"),
        F.avg("u").alias("avg_user_cpu_ms"),
        F.avg("k").alias("avg_kernel_cpu_ms"),
        F.avg("i").alias("avg_idle_cpu_ms"),
    )
    return analysis.speedups(prof, "function_name", "function_memory")


def cheapest_memory_per_function(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest and fastest memory size per function in the sweep."""
    r = _sweep_runs(spark, folder, ["function_name", "function_memory", "runtime"])
    r = r.filter(F.col("function_name").isNotNull() & F.col("function_memory").isNotNull()
                 & F.col("runtime").isNotNull())
    return analysis.cheapest_memory(r)


def cpu_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CPU times and runtime per memory size."""
    r = runs(spark, folder, ["function_memory", "runtime", "metrics"])
    m = normalized_metrics()
    return r.groupBy("function_memory").agg(
        F.count(F.lit(1)).alias("uses"),
        F.avg(m["cpu_user_ms"]).alias("avg_cpu_user_ms"),
        F.avg(m["cpu_kernel_ms"]).alias("avg_cpu_kernel_ms"),
        F.avg(m["cpu_idle_ms"]).alias("avg_cpu_idle_ms"),
        F.avg("runtime").alias("avg_runtime"),
    )


# ---- distributions and comparisons -------------------------------------------------


def runtime_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width runtime bins over the observed range."""
    return analysis.histogram(runs(spark, folder, ["runtime"]), "runtime", 10)


def runtime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, deviation and exact percentiles of runtime per function and memory."""
    r = runs(spark, folder, ["function_name", "function_memory", "runtime"])
    return analysis.exact_percentiles(r, ["function_name", "function_memory"], "runtime",
                                      {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_runtime_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate runtime percentiles per function (mergeable sketches)."""
    r = runs(spark, folder, ["function_name", "runtime"])
    g = r.groupBy("function_name").agg(
        F.count("runtime").alias("n"),
        F.percentile_approx("runtime", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return g.select("function_name", "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def compare_runtimes(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's t between Python and Java runtimes per function."""
    r = runs(spark, folder, ["function_name", "lang", "runtime"])
    return analysis.welch_t(r, "function_name", "lang", "python", "java", "runtime")


def platform_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Runtime, latency and probe overhead per platform and language."""
    r = runs(spark, folder, ["platform", "lang", "runtime", "round_trip_time", "framework_runtime"])
    share = F.when(
        F.col("framework_runtime").isNotNull() & (F.col("runtime") > 0), F.col("framework_runtime") / F.col("runtime")
    )
    return r.groupBy("platform", "lang").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("runtime").alias("avg_runtime"),
        infra.mean(latency()).alias("avg_latency"),
        F.avg("framework_runtime").alias("avg_framework_runtime"),
        F.avg(share).alias("framework_share"),
    )


def cpu_heterogeneity(spark: SparkSession, folder: str) -> DataFrame:
    """Each function's runtime per CPU type relative to its overall mean."""
    r = runs(spark, folder, ["function_name", "cpu_type", "runtime"])
    r = r.filter(F.col("function_name").isNotNull() & F.col("runtime").isNotNull())
    return analysis.heterogeneity(r)


def recommend_memory(spark: SparkSession, folder: str) -> DataFrame:
    """For AWS runs: available and used CPUs and the recommended memory size."""
    from runscope.operators.telemetry import memory_recommendation

    r = runs(spark, folder, ["platform", "function_memory", "user_runtime", "metrics"])
    m = normalized_metrics()
    r = r.withColumns({"cpu_user_ms": m["cpu_user_ms"], "cpu_kernel_ms": m["cpu_kernel_ms"]})
    r = r.filter(
        (F.col("platform") == "AWS Lambda") & F.col("function_memory").isNotNull() & (F.col("user_runtime") > 0)
        & F.col("cpu_user_ms").isNotNull() & F.col("cpu_kernel_ms").isNotNull()
    )
    return memory_recommendation(r).select(
        "record_id", "available_cpus", "utilized_cpus", "recommended_memory", "recommended_memory_inverted"
    )


def _model_rows(spark: SparkSession, folder: str, extra: list[str]) -> DataFrame:
    r = runs(spark, folder, ["function_name", "runtime", "function_memory", "metrics", *extra])
    m = normalized_metrics()
    r = r.withColumns({f: m[f] for f in analysis.MODEL_FEATURES})
    cond = F.col("function_name").isNotNull() & (F.col("runtime") > 0)
    for f in analysis.MODEL_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return r.filter(cond)


def fit_runtime_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per function: linear model of runtime on CPU time accounting, its MAPE
    and cost error."""
    rows = _model_rows(spark, folder, [])
    model = analysis.fit_linear(rows, "function_name", "runtime", analysis.MODEL_FEATURES)
    return analysis.model_quality(rows, model, "function_name", "runtime", analysis.MODEL_FEATURES)


def cross_platform_runtime_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """For each function and each configuration it ran on (platform, CPU type,
    memory size): its runtime predicted from CPU time accounting by a linear
    model fitted only on the function's runs in the other configurations, next
    to the observed mean and the held-out mean absolute percentage error. This
    is the prediction of a runtime on CPUs, memory sizes and platforms that
    were not profiled, measured on the ones that were."""
    rows = _model_rows(spark, folder, ["platform", "cpu_type"])
    out = analysis.held_out_predictions(rows, "function_name", ["platform", "cpu_type", "function_memory"],
                                        "runtime", analysis.MODEL_FEATURES)
    return out.select(
        "function_name", "platform", "cpu_type", "function_memory", "runs", "training_runs",
        "observed_runtime", "predicted_runtime", "mape",
    )


# ---- the run report ---------------------------------------------------------------


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """The standard group report: per value of cpu_type, function_memory,
    platform and the all-runs label, the run count and exact mean runtime,
    round trip, latency and overlap, cold starts and memory sizes."""
    from runscope.plans.report import STANDARD_SPEC, group_report

    return group_report(run_records(spark, folder), STANDARD_SPEC)


def report_document(spark: SparkSession, folder: str) -> DataFrame:
    """The standard report rendered as one document: (section_no, part,
    sort_key, line) rows that sort into preamble, raw runs, group sections
    and footers."""
    from runscope.plans.report import STANDARD_SPEC, report_document as render

    return render(run_records(spark, folder), STANDARD_SPEC)


def experiment_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored result file once, all columns, as the compacted table holds it."""
    return records(spark, folder, RECORD_COLUMNS).select(*RECORD_COLUMNS)



# ---- jobs that write their results -------------------------------------------------


def save_baseline_lists(spark: SparkSession, folder: str, out: str,
                        experiment: str = BASELINE_EXPERIMENT) -> tuple[str, str]:
    """Stores the baseline experiment's distinct containers and hosts, for
    comparing later experiments with it."""
    r = runs(spark, folder, ["experiment", "uuid", "vm_uptime"]).filter(F.col("experiment") == experiment)
    containers, hosts = f"{out}/containers", f"{out}/hosts"
    r.filter(F.col("uuid").isNotNull()).select("uuid").distinct().write.mode("overwrite").parquet(containers)
    r.filter(F.col("vm_uptime").isNotNull()).select("vm_uptime").distinct().write.mode("overwrite").parquet(hosts)
    return containers, hosts


def save_runtime_models(spark: SparkSession, folder: str, out: str) -> str:
    """Stores each function's fitted runtime model (intercept, coefficients,
    feature names) with its quality figures."""
    with scratch_scope(spark):
        model = fit_runtime_model(spark, folder).withColumn(
            "features", F.array(*[F.lit(f) for f in analysis.MODEL_FEATURES])
        )
        model.write.mode("overwrite").parquet(out)
    return out


def write_raw_by_group(spark: SparkSession, folder: str, out: str, key: str = "function_memory") -> str:
    """One folder per key value holding its runs in arrival order."""
    with scratch_scope(spark):
        raw_by_group(spark, folder, key).write.mode("overwrite").partitionBy(key).parquet(out)
    return out


def compact_result_files(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Reads JSON result files under `src` with the declared run schema, writes
    each record once into a table partitioned by experiment (a rerun replaces
    the experiments it rewrites), and returns the unreadable files."""
    from runscope.operators.combine import once_per_record
    from runscope.sinks.tables import write_runs
    from runscope.sources.run_files import read_run_files

    good, bad = read_run_files(spark, src)
    write_runs(once_per_record(good), out)
    return bad


# ---- further reports ------------------------------------------------------------------


def runtime_overlap_by_function_memory(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the share of its time that other runs of the same function and
    memory size ran alongside it: concurrency within one configuration, the
    overlap filter a memory sweep report uses."""
    r = runs(spark, folder, ["function_name", "function_memory", "start_time", "end_time"])
    return runtime_overlap(r, ["function_name", "function_memory"]).select(
        "record_id", "function_name", "function_memory", "runtime_overlap"
    )


def cost_by_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Billed cost of each experiment at each run's own memory size (runs
    without a memory size add 0), next to the cost at the default size, with
    the exact total runtime; both costs rounded half to even to 4 places."""
    r = runs(spark, folder, ["experiment", "function_memory", "runtime"])
    return r.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum(exact_value("runtime")), F.lit(0)).cast("decimal(38,2)").alias("total_runtime_ms"),
        infra.rounded_cost(F.sum(infra.cost_units("runtime", F.col("function_memory")))).alias("cost"),
        infra.rounded_cost(F.sum(infra.cost_units("runtime"))).alias("cost_at_default_memory"),
    )


def cold_start_flag_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per function and memory size: how often the probe's own new-container
    flag agrees with the first call recomputed from the container's calls
    (a probe that lost its marker file reports a warm container as new)."""
    r = runs(spark, folder, ["uuid", "start_time", "file_path", "function_name", "function_memory", "new_container"])
    calls = first_calls(r.withColumnRenamed("new_container", "reported"))
    agree = F.coalesce(F.col("reported") == F.col("new_container"), F.lit(False))
    return calls.groupBy("function_name", "function_memory").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("new_container") == 1).alias("cold_runs"),
        F.count_if(F.col("reported") == 1).alias("reported_cold_runs"),
        F.count_if(agree).alias("agreeing_runs"),
        (F.count_if(agree) / F.count(F.lit(1))).alias("agreement"),
    )


def payload_size_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per function: how runtime grows with the size of the payload it was
    called with: runs, mean payload length (characters), the correlation of
    runtime with payload length and the least-squares slope (ms per
    character) and intercept; over runs with a runtime."""
    r = runs(spark, folder, ["function_name", "payload", "runtime"]).filter(F.col("runtime").isNotNull())
    r = r.withColumn("payload_chars", F.length("payload").cast("double"))
    return r.groupBy("function_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("payload_chars").alias("avg_payload_chars"),
        F.corr("payload_chars", "runtime").alias("correlation"),
        F.regr_slope("runtime", "payload_chars").alias("ms_per_char"),
        F.regr_intercept("runtime", "payload_chars").alias("intercept_ms"),
    )


def burst_scaling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each burst of calls to a function: how many ran at once, and how many
    containers and hosts the platform used for them."""
    group = ["experiment", "function_name", "function_memory"]
    return bursts(runs(spark, folder, [*group, "start_time", "end_time", "uuid", "vm_uptime", "new_container", "runtime"]), group)


def freeze_thaw_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long platforms keep idle containers: the share of calls that start
    cold, and their latency, by how long the function had rested."""
    deployment = ["platform", "function_region", "lang", "function_name", "function_memory"]
    r = runs(spark, folder, [*deployment, "uuid", "start_time", "end_time", "file_path", "round_trip_time", "runtime"])
    return calls_after_rest(first_calls(r).withColumn("latency", latency()), deployment, ["platform", "lang"])


def host_contention_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much each function slows down while other runs share its host."""
    steal = normalized_metrics()["cpu_steal_ms"].alias("cpu_steal_ms")
    r = valid(run_records(spark, folder)).select(
        "record_id", "function_name", "function_memory", "vm_uptime", "start_time", "end_time", "runtime", steal
    )
    return host_contention(distinct_records(r))
