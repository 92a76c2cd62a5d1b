"""Telemetry from captured system text: /proc/stat, /proc/cpuinfo, meminfo,
vmstat, cgroup lines and the environment, polled by the probe inside each run;
plus the probe's named time marks.

All parsing is done with built-in string and higher-order functions, so it runs
in the JVM inside whole-stage code generation; polls are grouped per run with
partial aggregates (first and last poll as min/max of structs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.dialects import MS_PER_TICK
from runscope.functions.numeric import round_binary
from runscope.operators.running import running_aggregates

# /proc/stat CPU line fields after the name, in order.
STAT_FIELDS = ["user", "nice", "system", "idle", "iowait", "irq", "softirq", "steal", "guest", "guest_nice"]
# Output names of the first eight fields as CPU time deltas.
DELTA_NAMES = [
    "cpu_user_ms", "cpu_nice_ms", "cpu_kernel_ms", "cpu_idle_ms",
    "cpu_iowait_ms", "cpu_irq_ms", "cpu_softirq_ms", "cpu_steal_ms",
]

# Platform detection: (environment key that identifies it, platform name,
# container id key, function name key, memory key, region key), first match wins.
PLATFORM_RULES = [
    ("AWS_LAMBDA_LOG_STREAM_NAME", "AWS Lambda", "AWS_LAMBDA_LOG_STREAM_NAME", "AWS_LAMBDA_FUNCTION_NAME",
     "AWS_LAMBDA_FUNCTION_MEMORY_SIZE", "AWS_REGION"),
    ("X_GOOGLE_FUNCTION_NAME", "Google Cloud Functions", None, "X_GOOGLE_FUNCTION_NAME",
     "X_GOOGLE_FUNCTION_MEMORY_MB", "X_GOOGLE_FUNCTION_REGION"),
    ("__OW_ACTION_NAME", "IBM Cloud Functions", None, "__OW_ACTION_NAME", None, "__OW_API_HOST"),
    ("CONTAINER_NAME", "Azure Functions", "CONTAINER_NAME", "WEBSITE_SITE_NAME", None, "Location"),
    ("KUBERNETES_SERVICE_PORT_HTTPS", "OpenFaaS EKS", None, None, None, None),
]
UNKNOWN_PLATFORM = "Unknown Platform"

# Probe time marks and the phase durations derived from them: name -> (from, to).
PHASES = {
    "framework_runtime": ("start", "probe_done"),
    "user_runtime": ("probe_done", "user_done"),
    "framework_runtime_deltas": ("user_done", "deltas_done"),
    "runtime": ("start", "finish"),
    "download_done": ("start", "download_done"),
}

# Memory recommendation of the probe: clamp(round(a * x + b), lo, hi).
MB_PER_VCPU = 1792
REC_SLOPE = 0.000556
REC_INTERCEPT = 0.012346
REC_MIN_MB, REC_MAX_MB = 128, 10240


def _long(c: Column) -> Column:
    return c.try_cast("long")


def line_value(text: Column | str, pattern: str) -> Column:
    """The integer captured by `pattern` (a multi-line regex) in `text`, or null."""
    t = F.col(text) if isinstance(text, str) else text
    got = F.regexp_extract(t, pattern, 1)
    return F.when(got != "", _long(got))


def distinct_polls(captures: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (record_id, poll_ts); repeated polls are exact copies."""
    return captures.select("record_id", "poll_ts", *columns).dropDuplicates(["record_id", "poll_ts"])


# ---- /proc/stat -----------------------------------------------------------------


def parse_cpu_stat(captures: DataFrame) -> DataFrame:
    """One row per CPU line of each poll (total 'cpu' and 'cpuN'): ten counters
    in ms, with the poll's boot time and context switches."""
    polls = distinct_polls(captures, ["stat"])
    polls = polls.withColumns(
        {
            "boot_time": line_value("stat", r"(?m)^btime\s+(\d+)"),
            "context_switches": line_value("stat", r"(?m)^ctxt\s+(\d+)"),
        }
    )
    lines = polls.select(
        "record_id", "poll_ts", "boot_time", "context_switches", F.explode(F.split("stat", "\n")).alias("line")
    )
    words = lines.withColumn("w", F.split(F.trim(F.col("line")), r"\s+")).filter(
        F.col("w")[0].startswith("cpu")
    )
    fields = {f"{f}_ms": _long(F.try_element_at("w", F.lit(i + 2))) * F.lit(MS_PER_TICK) for i, f in enumerate(STAT_FIELDS)}
    return words.select(
        "record_id",
        "poll_ts",
        F.col("w")[0].alias("cpu"),
        *[e.alias(n) for n, e in fields.items()],
        "boot_time",
        "context_switches",
    )


def total_cpu_ticks(stat: Column | str) -> Column:
    """The total 'cpu ' line's first eight counters (ticks) as an array."""
    line = F.regexp_extract(F.col(stat) if isinstance(stat, str) else stat, r"(?m)^cpu\s+([^\n]*)", 1)
    w = F.split(F.trim(line), r"\s+")
    return F.array(*[_long(F.try_element_at(w, F.lit(i + 1))) for i in range(8)])


def poll_summary(captures: DataFrame) -> DataFrame:
    """One row per run with what run-level reports need from its polls, in a
    single aggregation (one shuffle): the number of distinct polls, the
    counters of the first and last poll, the parsed cpuinfo, environment
    (platform fields) and total memory of the earliest poll that has them.
    Every text is parsed before the shuffle, so only small structs move.
    Repeated polls are exact copies, so they change none of these."""
    ts = F.col("poll_ts")
    have = set(captures.columns)

    def text(c: str) -> Column:
        return F.col(c) if c in have else F.lit(None).cast("string")

    counters = F.struct(
        total_cpu_ticks(text("stat")).alias("t"),
        line_value(text("stat"), r"(?m)^ctxt\s+(\d+)").alias("ctxt"),
        line_value(text("vmstat"), r"(?m)^pgfault\s+(\d+)").alias("pf"),
        line_value(text("vmstat"), r"(?m)^pgmajfault\s+(\d+)").alias("mpf"),
    )
    aggs = [
        F.size(F.collect_set(ts)).alias("_polls"),
        F.min_by(counters, ts).alias("_first"),
        F.max_by(counters, ts).alias("_last"),
    ]
    if "cpuinfo" in have:
        cpu = F.struct(*[e.alias(n) for n, e in cpuinfo_fields(F.col("cpuinfo")).items()])
        aggs.append(F.min_by(cpu, F.when(F.col("cpuinfo").isNotNull(), ts)).alias("_cpu"))
    if "env" in have:
        plat = F.struct(*[e.alias(n) for n, e in platform_fields(F.col("env"), text("cgroup")).items()])
        aggs.append(F.min_by(plat, F.when(F.col("env").isNotNull(), ts)).alias("_env"))
    if "meminfo" in have:
        total = memory_values()["total_memory_kb"]
        aggs.append(F.min_by(F.struct(total.alias("kb")), F.when(F.col("meminfo").isNotNull(), ts)).alias("_mem"))
    return captures.groupBy("record_id").agg(*aggs)


def counter_deltas() -> dict[str, Column]:
    """Last poll minus first poll of each counter, over a poll summary; null
    (and `delta_error`) when the run has one poll only."""
    single = F.col("_polls") < 2

    def delta(last: Column, first: Column, scale: int = 1) -> Column:
        return F.when(~single, (last - first) * F.lit(scale)).cast("long")

    out = {name: delta(F.col("_last.t")[i], F.col("_first.t")[i], MS_PER_TICK) for i, name in enumerate(DELTA_NAMES)}
    out["context_switches"] = delta(F.col("_last.ctxt"), F.col("_first.ctxt"))
    out["page_faults"] = delta(F.col("_last.pf"), F.col("_first.pf"))
    out["major_page_faults"] = delta(F.col("_last.mpf"), F.col("_first.mpf"))
    out["delta_error"] = single
    return out


def cpu_deltas(captures: DataFrame) -> DataFrame:
    """CPU time and context switches used during each run, from its first and
    last polls; `delta_error` when there is one poll only."""
    d = counter_deltas()
    names = [*DELTA_NAMES, "context_switches", "delta_error"]
    return poll_summary(captures.select("record_id", "poll_ts", "stat")).select(
        "record_id", *[d[n].alias(n) for n in names]
    )


def core_utilization(captures: DataFrame) -> DataFrame:
    """How busy each CPU line ('cpu' the total, 'cpu0'... one core each) was
    between successive polls: the shares of its time that were busy, idle and
    taken by other guests of the host. They add up to 1, and are null if no
    time passed or a counter is missing or fell. A line seen once gives no row.

    The poll before is a running maximum over the polls, so a run that was
    polled very often is spread over many tasks."""
    counters = [f"{c}_ms" for c in STAT_FIELDS[:8]]
    lines = parse_cpu_stat(captures).select("record_id", "cpu", "poll_ts", F.array(*counters).alias("now"))
    polls = running_aggregates(
        lines, ["record_id", "cpu"], [F.col("poll_ts")], {"before": ("max", F.struct("poll_ts", "now"))}, exclusive=True
    )
    grown = F.transform(F.arrays_zip("now", F.col("before.now").alias("then")), lambda x: x["now"] - x["then"])
    whole = F.forall("grown", lambda x: F.coalesce(x >= 0, F.lit(False)))
    of = lambda *names: sum((F.col("grown")[STAT_FIELDS.index(n)] for n in names), F.lit(0))
    share = lambda *names: F.when(whole, F.try_divide(of(*names).cast("double"), of(*STAT_FIELDS[:8])))
    return polls.where("before is not null").withColumn("grown", grown).select(
        "record_id", "cpu", F.col("before.poll_ts").alias("from_ts"), F.col("poll_ts").alias("to_ts"),
        share("user", "nice", "system", "irq", "softirq").alias("busy_share"),
        share("idle", "iowait").alias("idle_share"),
        share("steal").alias("steal_share"),
    )


# ---- memory ----------------------------------------------------------------------


def memory_values() -> dict[str, Column]:
    return {
        "total_memory_kb": line_value("meminfo", r"(?m)^MemTotal:\s*(\d+)"),
        "free_memory_kb": line_value("meminfo", r"(?m)^MemFree:\s*(\d+)"),
        "page_faults": line_value("vmstat", r"(?m)^pgfault\s+(\d+)"),
        "major_page_faults": line_value("vmstat", r"(?m)^pgmajfault\s+(\d+)"),
    }


def parse_memory(captures: DataFrame) -> DataFrame:
    """Per poll: total and free memory (kB), page faults, major page faults."""
    polls = distinct_polls(captures, ["meminfo", "vmstat"])
    return polls.select("record_id", "poll_ts", *[e.alias(n) for n, e in memory_values().items()])


def memory_deltas(captures: DataFrame) -> DataFrame:
    """Page faults and major page faults during each run, first to last poll."""
    d = counter_deltas()
    names = ["page_faults", "major_page_faults", "delta_error"]
    return poll_summary(captures.select("record_id", "poll_ts", "vmstat")).select(
        "record_id", *[d[n].alias(n) for n in names]
    )


# ---- /proc/cpuinfo -----------------------------------------------------------------


def _line_value(text: Column, key: str) -> Column:
    """Value of the first 'key : value' line whose key (trimmed of spaces and
    tabs) is `key`, trimmed; null when there is no such line."""
    pattern = rf"(?m)^[ \t]*{key}[ \t]*:[ \t]*(.*?)[ \t]*$"
    return F.when(text.rlike(rf"(?m)^[ \t]*{key}[ \t]*:"), F.regexp_extract(text, pattern, 1))


def cpuinfo_fields(text: Column) -> dict[str, Column]:
    """CPU type, model, core count, architecture and feature flags of one
    /proc/cpuinfo text. Lines are 'key : value'; each field is found with one
    line-anchored regular expression over the text (no per-line arrays)."""
    model_name = _line_value(text, "model name")
    flags_text = F.coalesce(_line_value(text, "flags"), _line_value(text, "Features"))
    return {
        "cpu_type": model_name,
        "cpu_model": _line_value(text, "model"),
        "cpu_cores": F.regexp_count(text, F.lit(r"(?m)^[ \t]*processor[ \t]*:")).cast("int"),
        "architecture": F.when(model_name.isNotNull(), F.lit("x86")).otherwise(F.lit("arm64")),
        "flags": F.when(flags_text.isNotNull(), F.split(flags_text, " ")),
    }


def parse_cpu_info(captures: DataFrame) -> DataFrame:
    """Per run with captured cpuinfo: CPU type, model, cores, architecture, flags."""
    first = poll_summary(captures.select("record_id", "poll_ts", "cpuinfo")).filter(F.col("_cpu").isNotNull())
    return first.select("record_id", "_cpu.*")


def platform_fields(env: Column, cgroup: Column) -> dict[str, Column]:
    """Platform and its identifiers from the environment map (first rule whose
    key is present wins) and, on AWS, the host id from cgroup lines."""

    def pick(i: int) -> Column:
        out = F.lit(None).cast("string")
        for rule in reversed(PLATFORM_RULES):
            value = F.lit(rule[1]) if i == 1 else (env.getItem(rule[i]) if rule[i] else F.lit(None).cast("string"))
            out = F.when(F.map_contains_key(env, rule[0]), value).otherwise(out)
        return out

    platform = F.coalesce(pick(1), F.lit(UNKNOWN_PLATFORM))
    vm = F.regexp_extract(cgroup, r"sandbox-root-(.{6})", 1)
    return {
        "platform": platform,
        "function_name": pick(3),
        "function_memory": pick(4).try_cast("int"),
        "function_region": pick(5),
        "container_id": pick(2),
        "vm_id": F.when((platform == "AWS Lambda") & (F.coalesce(vm, F.lit("")) != ""), vm),
    }


def detect_platform(captures: DataFrame) -> DataFrame:
    """Per run with an environment: platform, function, memory, region,
    container and host ids."""
    first = poll_summary(captures.select("record_id", "poll_ts", "env", "cgroup")).filter(F.col("_env").isNotNull())
    return first.select("record_id", "_env.*")


def probe_capture_enrichment(captures: DataFrame) -> DataFrame:
    """One row per run: platform, CPU description, CPU and memory deltas and
    total memory at the first poll, all from one aggregation of its polls."""
    d = counter_deltas()
    return poll_summary(captures).select(
        "record_id",
        *[F.col(f"_env.{n}").alias(n) for n in ("platform", "function_name", "vm_id")],
        *[F.col(f"_cpu.{n}").alias(n) for n in ("cpu_type", "cpu_model", "cpu_cores", "architecture")],
        *[d[n].alias(n) for n in ("cpu_user_ms", "cpu_kernel_ms", "context_switches", "page_faults",
                                  "major_page_faults", "delta_error")],
        F.col("_mem.kb").alias("total_memory_kb"),
    )


# ---- time marks and recommendations ------------------------------------------------------


def phase_timings(marks: DataFrame) -> DataFrame:
    """Per run: phase durations from the earliest time of each named mark;
    null where a mark is missing."""
    names = sorted({m for pair in PHASES.values() for m in pair})
    pivoted = marks.groupBy("record_id").pivot("mark", names).agg(F.min("ts"))
    return pivoted.select(
        "record_id", *[(F.col(b) - F.col(a)).cast("long").alias(n) for n, (a, b) in PHASES.items()]
    )


def memory_recommendation(runs: DataFrame, memory: str = "function_memory", user_runtime: str = "user_runtime") -> DataFrame:
    """Available and utilized CPUs and the probe's memory recommendation, as
    the probe writes it and with its formula inverted (memory from CPUs)."""
    available = F.col(memory) / F.lit(MB_PER_VCPU)
    utilized = (F.col("cpu_user_ms") + F.col("cpu_kernel_ms")) / F.col(user_runtime)
    x = F.when(available - utilized < 0.1, available * 1.1).otherwise(utilized)

    def clamp(v: Column) -> Column:
        return F.least(F.greatest(round_binary(v, 0), F.lit(float(REC_MIN_MB))), F.lit(float(REC_MAX_MB))).cast("int")

    return runs.withColumns(
        {
            "available_cpus": round_binary(available, 3),
            "utilized_cpus": round_binary(utilized, 3),
            "recommended_memory": clamp(F.lit(REC_SLOPE) * x + F.lit(REC_INTERCEPT)),
            "recommended_memory_inverted": clamp((x - F.lit(REC_INTERCEPT)) / F.lit(REC_SLOPE)),
        }
    )
