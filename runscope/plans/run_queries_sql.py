"""Reference SQL for the run-record queries, written independently of the
DataFrame code (plain joins and windows) so that tests can check one against
the other. Tables are views named after the tables (run_records, ...)."""

from __future__ import annotations

# Valid runs, once per record id.
_RUNS = """runs AS (
  SELECT * FROM run_records WHERE version IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY record_id) = 1
)"""

# Every record once, valid or not.
_RECORDS = """recs AS (
  SELECT * FROM run_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY record_id) = 1
)"""


def _cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


def _half_even(num: str, den: str, scale: int = 2) -> str:
    """num / den (integers, den > 0) rounded half to even, as DECIMAL(38, scale) units of 10^-scale;
    num is already in those units."""
    q = f"(({num}) - ((({num}) % ({den})) + ({den})) % ({den})) // ({den})"
    r = f"(({num}) - ({q}) * ({den}))"
    up = f"(CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND ({q}) % 2 <> 0) THEN 1 ELSE 0 END)"
    unit = "0." + "0" * (scale - 1) + "1"
    return f"(CASE WHEN ({den}) > 0 THEN CAST(({q}) + {up} AS DECIMAL(38,0)) * {unit} END)"


def _exact_avg(x: str) -> str:
    """Exact mean of a 2-decimal column rounded half to even, DECIMAL(38,2)."""
    return f"CAST({_half_even(f'sum({_cents(x)})', f'count({x})')} AS DECIMAL(38,2))"


_LATENCY = "(CAST(round(round_trip_time * 100) AS HUGEINT) - 100 * CAST(trunc(runtime) AS HUGEINT)) / 100.0"
_LATENCY_CENTS = "(CAST(round(round_trip_time * 100) AS HUGEINT) - 100 * CAST(trunc(runtime) AS HUGEINT))"
_ORDER = "end_time IS NULL, end_time, file_path, record_id"


def _mean(x: str) -> str:
    """Mean of a 2-decimal column as the library computes it: the exact sum of
    hundredths as a double, over 100, over the count."""
    return f"(CAST(sum({_cents(x)}) AS DOUBLE) / 100 / count({x}))"


_MEAN_LATENCY = f"(CAST(sum({_LATENCY_CENTS}) AS DOUBLE) / 100 / count({_LATENCY_CENTS}))"

VALID_RUNS_SQL = f"""WITH {_RUNS}
SELECT record_id, experiment, version FROM runs"""

LABEL_RUNS_SQL = f"""WITH {_RUNS}
SELECT record_id, 'Final Results:' AS z_all,
  CASE WHEN cpu_type IS NOT NULL AND cpu_model IS NOT NULL THEN cpu_type || ' - Model ' || cpu_model ELSE cpu_type END
    AS cpu_label,
  CASE WHEN platform IS NULL THEN endpoint END AS endpoint_label
FROM runs"""

WITH_LATENCY_SQL = f"""WITH {_RUNS}
SELECT record_id, CAST({_LATENCY_CENTS} * 0.01 AS DECIMAL(38,2)) AS latency FROM runs"""


def _overlap_sql(keyed: bool) -> str:
    key_eq = "a.function_name IS NOT DISTINCT FROM b.function_name AND" if keyed else ""
    cols = "r.record_id, r.function_name" if keyed else "r.record_id"
    return f"""WITH {_RUNS},
good AS (
  SELECT record_id, function_name, start_time AS s, end_time AS e FROM runs
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time
),
shared AS (
  SELECT a.record_id, sum(least(a.e, b.e) - greatest(a.s, b.s)) AS t, any_value(a.e - a.s) AS len
  FROM good a JOIN good b ON {key_eq} b.s < a.e AND b.e > a.s AND a.record_id <> b.record_id
  GROUP BY a.record_id
)
SELECT {cols},
  CAST(coalesce({_half_even('CAST(t AS HUGEINT) * 100', 'len')}, 0) AS DECIMAL(38,2)) AS runtime_overlap
FROM runs r LEFT JOIN shared USING (record_id)"""


RUNTIME_OVERLAP_BY_FUNCTION_SQL = _overlap_sql(True)
RUNTIME_OVERLAP_ALL_SQL = _overlap_sql(False)

CPU_TYPE_REPORT_SQL = f"""WITH {_RUNS},
lab AS (
  SELECT *, CASE WHEN cpu_type IS NOT NULL AND cpu_model IS NOT NULL THEN cpu_type || ' - Model ' || cpu_model
    ELSE cpu_type END AS cpu_label, {_LATENCY} AS latency
  FROM runs
),
hosts AS (
  SELECT cpu_label, string_agg(CAST(vm_uptime AS VARCHAR), '; ' ORDER BY vm_uptime) AS vm_uptime_list
  FROM (SELECT DISTINCT cpu_label, vm_uptime FROM lab WHERE vm_uptime IS NOT NULL) GROUP BY cpu_label
)
SELECT g.cpu_label, uses, cold_starts, avg_runtime, avg_latency, coalesce(h.vm_uptime_list, '') AS vm_uptime_list
FROM (
  SELECT cpu_label, count(*) AS uses, CAST(sum(new_container) AS BIGINT) AS cold_starts,
    {_exact_avg('runtime')} AS avg_runtime, {_exact_avg('latency')} AS avg_latency
  FROM lab GROUP BY cpu_label
) g LEFT JOIN hosts h ON g.cpu_label IS NOT DISTINCT FROM h.cpu_label"""

RUN_REPORT_SQL = f"""WITH {_RUNS},
good AS (
  SELECT record_id, function_name, start_time AS s, end_time AS e FROM runs
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time
),
shared AS (
  SELECT a.record_id, sum(least(a.e, b.e) - greatest(a.s, b.s)) AS t, any_value(a.e - a.s) AS len
  FROM good a JOIN good b ON a.function_name IS NOT DISTINCT FROM b.function_name
    AND b.s < a.e AND b.e > a.s AND a.record_id <> b.record_id
  GROUP BY a.record_id
),
enriched AS (
  SELECT r.*, {_LATENCY} AS latency,
    CAST(coalesce({_half_even('CAST(t AS HUGEINT) * 100', 'len')}, 0) AS DECIMAL(38,2)) AS runtime_overlap
  FROM runs r LEFT JOIN shared USING (record_id)
),
long AS (
  SELECT 'cpu_type' AS group_column, cpu_type AS group_value, * FROM enriched
  UNION ALL SELECT 'function_memory', CAST(function_memory AS VARCHAR), * FROM enriched
  UNION ALL SELECT 'platform', platform, * FROM enriched
  UNION ALL SELECT 'z_all', 'Final Results:', * FROM enriched
)
SELECT group_column, group_value, count(*) AS uses,
  {_exact_avg('runtime')} AS avg_runtime,
  {_exact_avg('round_trip_time')} AS avg_round_trip_time,
  {_exact_avg('latency')} AS avg_latency,
  {_exact_avg('runtime_overlap')} AS avg_runtime_overlap,
  CAST(sum(new_container) AS BIGINT) AS sum_new_container,
  coalesce(array_to_string(list_sort(list(DISTINCT function_memory) FILTER (WHERE function_memory IS NOT NULL)), '; '),
    '') AS memory_list
FROM long GROUP BY group_column, group_value"""

ESTIMATE_COST_SQL = f"""WITH {_RUNS}
SELECT function_name, function_memory, count(*) AS runs,
  CAST(coalesce(sum({_cents('runtime')}), 0) * 0.01 AS DECIMAL(38,2)) AS total_runtime_ms,
  CAST({_half_even(
      f'coalesce(sum({_cents("runtime")} * CAST(function_memory AS HUGEINT) * 1667), 0)',
      '1000000000000', 4)} AS DECIMAL(38,4)) AS cost
FROM runs GROUP BY function_name, function_memory"""

FIRST_RUN_PER_CONTAINER_SQL = f"""WITH {_RUNS}
SELECT uuid, arg_min(record_id, ({_ORDER.replace('end_time IS NULL', 'CAST(end_time IS NULL AS INT)')})) AS record_id,
  count(*) AS uses
FROM runs WHERE uuid IS NOT NULL GROUP BY uuid"""

COLD_STARTS_SQL = f"""WITH {_RUNS},
seq AS (
  SELECT record_id, uuid,
    row_number() OVER (PARTITION BY uuid ORDER BY start_time IS NULL, start_time, file_path, record_id) AS invocation,
    new_container AS reported_new_container
  FROM runs WHERE uuid IS NOT NULL
)
SELECT record_id, uuid, invocation, CAST(invocation = 1 AS INT) AS new_container, reported_new_container FROM seq"""

TENANCY_SQL = f"""WITH {_RUNS},
h AS (
  SELECT *, count(*) OVER (PARTITION BY vm_id) AS tenants,
    first_value(cpu_type) OVER (PARTITION BY vm_id ORDER BY {_ORDER}) AS first_cpu
  FROM runs WHERE vm_id IS NOT NULL
)
SELECT record_id, vm_id, tenants, coalesce(first_cpu, 'None') || ' - ' || CAST(tenants AS VARCHAR) AS z_tenancy FROM h"""

CONTAINERS_PER_HOST_SQL = f"""WITH {_RUNS},
hosted AS (SELECT * FROM runs WHERE vm_uptime IS NOT NULL),
homes AS (
  SELECT uuid, vm_uptime FROM hosted WHERE uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY {_ORDER}) = 1
)
SELECT h.vm_uptime, coalesce(c.containers, 0) AS containers, h.runs
FROM (SELECT vm_uptime, count(*) AS runs FROM hosted GROUP BY vm_uptime) h
LEFT JOIN (SELECT vm_uptime, count(*) AS containers FROM homes GROUP BY vm_uptime) c USING (vm_uptime)"""

CPU_SUMMARY_SQL = f"""WITH {_RUNS}
SELECT cpu_type, count(*) AS uses, CAST(coalesce(sum({_cents('runtime')}), 0) AS DOUBLE) / 100 AS total_runtime,
  {_mean('round_trip_time')} AS avg_round_trip_time, {_mean('runtime')} AS avg_runtime, {_MEAN_LATENCY} AS avg_latency,
  count(DISTINCT vm_uptime) AS hosts
FROM runs GROUP BY cpu_type"""

LOAD_BALANCE_SQL = f"""WITH {_RUNS},
c AS (SELECT uuid, count(*) AS n FROM runs WHERE uuid IS NOT NULL GROUP BY uuid),
h AS (SELECT vm_uptime, count(*) AS n FROM runs WHERE vm_uptime IS NOT NULL GROUP BY vm_uptime)
SELECT 'container' AS level, count(*) AS units, sum(n) AS runs, avg(n) AS mean_uses, var_pop(n) AS uses_variance,
  stddev_pop(n) AS uses_stddev FROM c
UNION ALL
SELECT 'host', count(*), sum(n), avg(n), var_pop(n), stddev_pop(n) FROM h"""

INFRASTRUCTURE_REPORT_SQL = f"""WITH {_RUNS},
base_c AS (SELECT DISTINCT uuid FROM runs WHERE experiment = 'exp_baseline' AND uuid IS NOT NULL),
base_h AS (SELECT DISTINCT vm_uptime FROM runs WHERE experiment = 'exp_baseline' AND vm_uptime IS NOT NULL),
rc AS (SELECT experiment, count(*) AS n FROM (SELECT DISTINCT experiment, uuid FROM runs WHERE uuid IN
  (SELECT uuid FROM base_c)) GROUP BY experiment),
rh AS (SELECT experiment, count(*) AS n FROM (SELECT DISTINCT experiment, vm_uptime FROM runs WHERE vm_uptime IN
  (SELECT vm_uptime FROM base_h)) GROUP BY experiment),
uses AS (SELECT experiment, var_pop(n) AS v FROM (SELECT experiment, uuid, count(*) AS n FROM runs
  WHERE uuid IS NOT NULL GROUP BY experiment, uuid) GROUP BY experiment),
m AS (
  SELECT experiment, count(*) AS runs, count(DISTINCT uuid) AS containers,
    count(*) FILTER (WHERE new_container = 1) AS cold_starts, count(DISTINCT vm_uptime) AS hosts,
    {_mean('runtime')} AS avg_runtime, {_mean('round_trip_time')} AS avg_round_trip_time, {_MEAN_LATENCY} AS avg_latency,
    CAST({_half_even(f'coalesce(sum({_cents("runtime")} * 3008 * 1667), 0)', '1000000000000', 4)}
      AS DECIMAL(38,4)) AS cost
  FROM runs GROUP BY experiment
)
SELECT m.experiment, runs, containers, cold_starts, coalesce(rc.n, 0) AS recycled_containers,
  containers - coalesce(rc.n, 0) AS new_containers, hosts, coalesce(rh.n, 0) AS recycled_hosts,
  avg_runtime, avg_round_trip_time, avg_latency, uses.v AS uses_variance, cost
FROM m LEFT JOIN rc USING (experiment) LEFT JOIN rh USING (experiment) LEFT JOIN uses USING (experiment)"""

_PURGE = f"""flags AS (
  SELECT *,
    (coalesce(lower(CAST(lang AS VARCHAR)) = 'bash', false)
      OR coalesce(lower(CAST(function_memory AS VARCHAR)) = '128', false)) AS invalid,
    (uuid IS NOT NULL AND row_number() OVER (PARTITION BY uuid ORDER BY {_ORDER}) > 1) AS duplicate
  FROM runs
)"""

PURGE_RUNS_SQL = f"""WITH {_RUNS}, {_PURGE}
SELECT record_id, uuid, function_memory, lang FROM flags WHERE NOT invalid AND NOT duplicate"""

REPORT_COUNTS_SQL = f"""WITH {_RUNS}, {_PURGE},
kept AS (SELECT * FROM flags WHERE NOT invalid AND NOT duplicate)
SELECT (SELECT count(*) FROM flags) AS successful_runs,
  (SELECT count(*) FROM flags WHERE invalid OR duplicate) AS removed_runs,
  (SELECT count(*) FILTER (WHERE invalid) + count(*) FILTER (WHERE duplicate) FROM flags) AS rule_hits,
  (SELECT count(DISTINCT cpu_type) + max(CASE WHEN cpu_type IS NULL THEN 1 ELSE 0 END) FROM kept) AS distinct_cpu_type,
  (SELECT count(DISTINCT function_memory) + max(CASE WHEN function_memory IS NULL THEN 1 ELSE 0 END) FROM kept)
    AS distinct_function_memory,
  (SELECT count(DISTINCT platform) + max(CASE WHEN platform IS NULL THEN 1 ELSE 0 END) FROM kept) AS distinct_platform"""

STAGE_RUNNING_TOTALS_SQL = f"""WITH {_RUNS},
chain AS (
  SELECT record_id, pipeline_stage, runtime, round_trip_time, iteration, run_id, thread_id, file_path,
    sum(CASE WHEN runtime IS NULL THEN 1 ELSE 0 END) OVER w AS seg_rt,
    sum(CASE WHEN round_trip_time IS NULL THEN 1 ELSE 0 END) OVER w AS seg_rtt
  FROM runs WHERE experiment = 'exp_pipeline_chain' AND pipeline_stage IS NOT NULL
  WINDOW w AS (PARTITION BY iteration, run_id, thread_id ORDER BY pipeline_stage, file_path, record_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT record_id, pipeline_stage,
  CASE WHEN runtime IS NOT NULL THEN CAST(sum({_cents('runtime')}) OVER (PARTITION BY iteration, run_id, thread_id, seg_rt
    ORDER BY pipeline_stage, file_path, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 0.01
    AS DECIMAL(38,2)) END AS runtime_pipeline,
  CASE WHEN round_trip_time IS NOT NULL THEN CAST(sum({_cents('round_trip_time')}) OVER (PARTITION BY iteration, run_id,
    thread_id, seg_rtt ORDER BY pipeline_stage, file_path, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    * 0.01 AS DECIMAL(38,2)) END AS round_trip_pipeline
FROM chain"""

RUNTIME_STATS_SQL = f"""WITH {_RUNS}
SELECT function_name, function_memory, count(runtime) AS n, avg(runtime) AS mean,
  CASE WHEN count(runtime) >= 2 THEN stddev_samp(runtime) END AS stddev, min(runtime) AS min,
  quantile_cont(runtime, 0.5) AS p50, quantile_cont(runtime, 0.9) AS p90, quantile_cont(runtime, 0.99) AS p99,
  max(runtime) AS max
FROM runs GROUP BY function_name, function_memory"""

RUNTIME_HISTOGRAM_SQL = f"""WITH {_RUNS},
v AS (SELECT runtime FROM runs WHERE runtime IS NOT NULL),
b AS (SELECT min(runtime) AS lo, max(runtime) AS hi, (max(runtime) - min(runtime)) / 10 AS w FROM v),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
    ELSE least(10, 1 + (SELECT count(*) FROM range(1, 10) t(i) WHERE v.runtime >= b.lo + t.i * b.w)) END AS bin
  FROM v, b
)
SELECT CAST(g.i AS INT) AS bin, b.lo + (g.i - 1) * b.w AS lower, b.lo + g.i * b.w AS upper,
  coalesce((SELECT count(*) FROM binned WHERE binned.bin = g.i), 0) AS runs
FROM range(1, 11) g(i), b"""

RAW_BY_GROUP_SQL = f"""WITH {_RUNS}
SELECT function_memory, CAST(row_number() OVER (PARTITION BY function_memory ORDER BY {_ORDER}) AS INT) AS position,
  record_id, runtime
FROM runs"""

EXPERIMENT_INVENTORY_SQL = """WITH t AS (
  SELECT replace(split_part(file_path, '/', 2), '-', '_') AS experiment, * FROM run_records
)
SELECT experiment, count(DISTINCT record_id) AS files,
  count(DISTINCT record_id) FILTER (WHERE version IS NOT NULL) AS valid_files,
  count(DISTINCT function_name) AS functions, timezone('UTC', min(landed_at)) AS first_landed,
  timezone('UTC', max(landed_at)) AS last_landed,
  count(*) - count(DISTINCT record_id) AS repeated_rows
FROM t GROUP BY experiment"""

CONCURRENCY_PEAK_SQL = f"""WITH {_RUNS},
good AS (SELECT function_name, start_time, end_time FROM runs
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time),
ev AS (
  SELECT function_name, t, sum(d) AS d FROM (
    SELECT function_name, start_time AS t, 1 AS d FROM good UNION ALL SELECT function_name, end_time, -1 FROM good
  ) GROUP BY function_name, t
),
act AS (SELECT function_name, t, sum(d) OVER (PARTITION BY function_name ORDER BY t) AS active FROM ev)
SELECT a.function_name, max(active) AS peak, arg_min(t, (-active, t)) AS peak_at,
  (SELECT count(*) FROM good g WHERE g.function_name IS NOT DISTINCT FROM a.function_name) AS runs
FROM act a GROUP BY a.function_name"""

CONTAINER_LIFETIME_SQL = f"""WITH {_RUNS},
t AS (
  SELECT uuid, experiment, start_time, end_time,
    max(end_time) OVER (PARTITION BY uuid ORDER BY start_time, file_path, record_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM runs WHERE uuid IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
)
SELECT uuid, count(*) AS uses, min(start_time) AS first_start, max(end_time) AS last_end,
  max(end_time) - min(start_time) AS span_ms, greatest(coalesce(max(start_time - busy_until), 0), 0) AS max_idle_ms,
  count(DISTINCT experiment) AS experiments
FROM t GROUP BY uuid"""


def _num(v: str) -> str:
    """A metric text as a number, null unless it is written as one."""
    return (f"(CASE WHEN regexp_full_match(trim({v}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST(trim({v}) AS DOUBLE) END)")


def _first_present(*keys: str) -> str:
    out = _num(f"metrics['{keys[-1]}']")
    for k in reversed(keys[:-1]):
        out = f"(CASE WHEN map_contains(metrics, '{k}') THEN {_num(f'metrics[{chr(39)}{k}{chr(39)}]')} ELSE {out} END)"
    return out


_TICKS = "(CASE WHEN map_contains(metrics, 'cpuUserDelta') THEN 1 ELSE 10 END)"
_NORMALIZED = {
    "cpu_user_ms": f"{_first_present('cpuUserDelta', 'cpuUsrDelta')} * {_TICKS}",
    "cpu_kernel_ms": f"{_first_present('cpuKernelDelta', 'cpuKrnDelta')} * {_TICKS}",
    "cpu_idle_ms": f"{_first_present('cpuIdleDelta')} * {_TICKS}",
    "cpu_iowait_ms": f"{_first_present('cpuIOWaitDelta', 'cpuIowaitDelta')} * {_TICKS}",
    "cpu_steal_ms": f"{_first_present('cpuStealDelta', 'vmcpustealDelta')} * {_TICKS}",
    "context_switches": _first_present("contextSwitchesDelta", "contextSwitchDelta"),
    "page_faults": _first_present("pageFaultsDelta"),
    "major_page_faults": _first_present("majorPageFaultsDelta"),
}

NORMALIZE_DIALECTS_SQL = f"""WITH {_RECORDS}
SELECT record_id, {', '.join(f'{e} AS {n}' for n, e in _NORMALIZED.items())} FROM recs"""

_FIRST = f"row_number() OVER (PARTITION BY {{key}} ORDER BY {_ORDER}) = 1"

CONTAINER_SUMMARY_SQL = f"""WITH {_RUNS},
owned AS (SELECT * FROM runs WHERE uuid IS NOT NULL),
f AS (SELECT uuid, vm_uptime AS first_host, cpu_type AS first_cpu_type FROM owned
  QUALIFY {_FIRST.format(key='uuid')}),
g AS (
  SELECT uuid, count(*) AS uses, CAST(coalesce(sum({_cents('runtime')}), 0) AS DOUBLE) / 100 AS total_runtime,
    {_mean('round_trip_time')} AS avg_round_trip_time, {_mean('runtime')} AS avg_runtime, {_MEAN_LATENCY} AS avg_latency
  FROM owned GROUP BY uuid
)
SELECT uuid, first_host, first_cpu_type, uses, total_runtime, avg_round_trip_time, avg_runtime, avg_latency,
  power(uses - avg(uses) OVER (), 2) AS uses_sq_dev
FROM g JOIN f USING (uuid)"""

HOST_SUMMARY_SQL = f"""WITH {_RUNS},
hosted AS (SELECT *, {_NORMALIZED['cpu_steal_ms']} AS steal FROM runs WHERE vm_uptime IS NOT NULL),
f AS (SELECT vm_uptime, cpu_type FROM hosted QUALIFY {_FIRST.format(key='vm_uptime')}),
homes AS (SELECT uuid, vm_uptime FROM hosted WHERE uuid IS NOT NULL QUALIFY {_FIRST.format(key='uuid')}),
c AS (SELECT vm_uptime, count(*) AS containers FROM homes GROUP BY vm_uptime),
g AS (
  SELECT vm_uptime, count(*) AS uses, CAST(coalesce(sum({_cents('runtime')}), 0) AS DOUBLE) / 100 AS total_runtime,
    {_mean('round_trip_time')} AS avg_round_trip_time, {_mean('runtime')} AS avg_runtime, {_MEAN_LATENCY} AS avg_latency,
    avg(steal) AS avg_cpu_steal_ms
  FROM hosted GROUP BY vm_uptime
)
SELECT vm_uptime, f.cpu_type, 1769904000 - vm_uptime AS uptime_s, uses, coalesce(c.containers, 0) AS containers,
  total_runtime, avg_round_trip_time, avg_runtime, avg_latency, avg_cpu_steal_ms
FROM g JOIN f USING (vm_uptime) LEFT JOIN c USING (vm_uptime)"""

CPU_TENANCY_REPORT_SQL = f"""WITH {_RUNS},
hosted AS (SELECT * FROM runs WHERE vm_uptime IS NOT NULL),
f AS (SELECT vm_uptime, cpu_type FROM hosted QUALIFY {_FIRST.format(key='vm_uptime')}),
h AS (
  SELECT vm_uptime, count(*) AS tenancy, sum({_cents('runtime')}) AS rt, sum({_cents('round_trip_time')}) AS rtt,
    sum({_LATENCY_CENTS}) AS lat
  FROM hosted GROUP BY vm_uptime
)
SELECT f.cpu_type, tenancy, count(*) AS occurrences,
  CAST(coalesce(sum(rt), 0) AS DOUBLE) / 100 AS total_runtime,
  CAST(coalesce(sum(rt), 0) AS DOUBLE) / 100 / count(*) / tenancy AS avg_runtime,
  CAST(coalesce(sum(rtt), 0) AS DOUBLE) / 100 / count(*) / tenancy AS avg_round_trip_time,
  CAST(coalesce(sum(lat), 0) AS DOUBLE) / 100 / count(*) / tenancy AS avg_latency
FROM h JOIN f USING (vm_uptime) GROUP BY f.cpu_type, tenancy"""

_SWEEP = "runs WHERE experiment = 'exp_mem_sweep' AND iteration >= 1"

MEMORY_SWEEP_REPORT_SQL = f"""WITH {_RUNS},
p AS (
  SELECT function_name, function_memory, count(*) AS uses, avg(runtime) AS avg_runtime,
    avg({_NORMALIZED['cpu_user_ms']}) AS avg_user_cpu_ms, avg({_NORMALIZED['cpu_kernel_ms']}) AS avg_kernel_cpu_ms,
    avg({_NORMALIZED['cpu_idle_ms']}) AS avg_idle_cpu_ms
  FROM {_SWEEP} GROUP BY function_name, function_memory
),
b AS (SELECT function_name, avg_runtime AS base FROM p WHERE function_memory IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY function_name ORDER BY function_memory) = 1)
SELECT p.*, CASE WHEN p.avg_runtime IS NULL OR b.base IS NULL OR p.avg_runtime = 0 THEN NULL
  ELSE b.base / p.avg_runtime END AS speedup
FROM p LEFT JOIN b ON p.function_name IS NOT DISTINCT FROM b.function_name"""

CHEAPEST_MEMORY_PER_FUNCTION_SQL = f"""WITH {_RUNS},
p AS (
  SELECT function_name, function_memory, avg(runtime) AS avg_runtime,
    avg(runtime) / 1000 * 0.00001667 * function_memory / 1000 AS cost_per_call
  FROM {_SWEEP} AND function_name IS NOT NULL AND function_memory IS NOT NULL AND runtime IS NOT NULL
  GROUP BY function_name, function_memory
),
c AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY function_name ORDER BY cost_per_call, function_memory) = 1),
f AS (SELECT function_name, function_memory AS fastest_memory FROM p
  QUALIFY row_number() OVER (PARTITION BY function_name ORDER BY avg_runtime, function_memory) = 1)
SELECT c.function_name, c.function_memory AS best_memory, c.avg_runtime, c.cost_per_call, f.fastest_memory,
  (SELECT count(*) FROM p WHERE p.function_name = c.function_name) AS sizes
FROM c JOIN f USING (function_name)"""

CPU_TIME_PROFILE_SQL = f"""WITH {_RUNS}
SELECT function_memory, count(*) AS uses, avg({_NORMALIZED['cpu_user_ms']}) AS avg_cpu_user_ms,
  avg({_NORMALIZED['cpu_kernel_ms']}) AS avg_cpu_kernel_ms, avg({_NORMALIZED['cpu_idle_ms']}) AS avg_cpu_idle_ms,
  avg(runtime) AS avg_runtime
FROM runs GROUP BY function_memory"""

_TOTALS_HEAD, _TOTALS_TAIL = STAGE_RUNNING_TOTALS_SQL.rsplit("SELECT record_id, pipeline_stage,", 1)
CHAIN_STAGE_REPORT_SQL = f"""WITH t AS ({_TOTALS_HEAD}SELECT record_id, pipeline_stage, iteration, run_id, thread_id,
  file_path,{_TOTALS_TAIL})
SELECT iteration, run_id, thread_id, count(*) AS stages, min(pipeline_stage) AS first_stage,
  max(pipeline_stage) AS last_stage,
  arg_max_null(runtime_pipeline, (pipeline_stage, file_path, record_id)) AS runtime_total,
  arg_max_null(round_trip_pipeline, (pipeline_stage, file_path, record_id)) AS round_trip_total
FROM t GROUP BY iteration, run_id, thread_id"""

TENANCY_PER_ITERATION_SQL = f"""WITH {_RUNS},
k AS (SELECT *, vm_id || '[' || CAST(iteration AS VARCHAR) || ']' AS vm_iteration FROM runs WHERE vm_id IS NOT NULL),
h AS (
  SELECT *, count(*) OVER (PARTITION BY vm_iteration) AS tenants,
    first_value(cpu_type) OVER (PARTITION BY vm_iteration ORDER BY {_ORDER}) AS first_cpu
  FROM k
)
SELECT record_id, vm_iteration, tenants, coalesce(first_cpu, 'None') || ' - ' || CAST(tenants AS VARCHAR) AS z_tenancy
FROM h"""

COMBINE_ITERATIONS_SQL = f"""WITH {_RUNS}
SELECT record_id, function_memory, iteration, vm_id || '[' || CAST(iteration AS VARCHAR) || ']' AS vm_iteration
FROM {_SWEEP}"""

UNION_EXPERIMENTS_SQL = f"""WITH {_RUNS}
SELECT record_id, experiment, uuid, runtime FROM runs WHERE experiment IN ('exp_baseline', 'exp_cold_probe')"""

LOAD_EXPERIMENT_SQL = f"""WITH {_RECORDS}
SELECT record_id, experiment, function_name, function_memory, runtime, 'lab-sweep' AS platform, 'jan' AS campaign
FROM recs WHERE experiment = 'exp_mem_sweep'"""

LATE_LANDING_REPORT_SQL = f"""WITH {_RECORDS},
d AS (SELECT experiment, epoch_ms(landed_at) - end_time AS delay_ms FROM recs WHERE end_time IS NOT NULL)
SELECT experiment, count(*) AS runs, count(*) FILTER (WHERE delay_ms > 3600000) AS late_runs,
  count(*) FILTER (WHERE delay_ms > 3600000) / count(*) AS late_share, max(delay_ms) AS max_delay_ms,
  avg(delay_ms) AS avg_delay_ms
FROM d GROUP BY experiment"""

ERROR_SUMMARY_SQL = f"""WITH {_RECORDS}
SELECT platform, trim(split_part(error, ':', 1)) AS kind, count(*) AS runs,
  count(*) FILTER (WHERE version IS NULL) AS failed_runs
FROM recs WHERE error IS NOT NULL GROUP BY platform, kind"""

METRIC_QUALITY_REPORT_SQL = f"""WITH {_RECORDS},
kv AS (SELECT lang, unnest(map_keys(metrics)) AS key, unnest(map_values(metrics)) AS value FROM recs),
j AS (
  SELECT lang, key, value, value IS NULL OR trim(value) = '' AS empty,
    coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) AS num
  FROM kv
)
SELECT lang, key, count(*) AS rows, count(*) FILTER (WHERE empty) AS empty,
  count(*) FILTER (WHERE NOT empty AND NOT num) AS unparseable,
  count(*) FILTER (WHERE num AND contains(trim(value), '.')) AS decimal_form,
  count(*) - count(*) FILTER (WHERE empty) - count(*) FILTER (WHERE NOT empty AND NOT num) AS numeric
FROM j GROUP BY lang, key"""

COLD_START_PENALTY_SQL = f"""WITH {_RUNS},
seq AS (
  SELECT function_name, function_memory, {_LATENCY} AS latency,
    row_number() OVER (PARTITION BY uuid ORDER BY start_time IS NULL, start_time, file_path, record_id) = 1 AS cold
  FROM runs WHERE uuid IS NOT NULL
)
SELECT function_name, function_memory, count(*) FILTER (WHERE cold) AS cold_runs,
  count(*) FILTER (WHERE NOT cold) AS warm_runs, avg(latency) FILTER (WHERE cold) AS avg_cold_latency,
  avg(latency) FILTER (WHERE NOT cold) AS avg_warm_latency,
  avg(latency) FILTER (WHERE cold) - avg(latency) FILTER (WHERE NOT cold) AS penalty
FROM seq GROUP BY function_name, function_memory"""

PLATFORM_COMPARISON_SQL = f"""WITH {_RUNS}
SELECT platform, lang, count(*) AS runs, avg(runtime) AS avg_runtime, {_MEAN_LATENCY} AS avg_latency,
  avg(framework_runtime) AS avg_framework_runtime,
  avg(CASE WHEN framework_runtime IS NOT NULL AND runtime > 0 THEN framework_runtime / runtime END) AS framework_share
FROM runs GROUP BY platform, lang"""

CPU_HETEROGENEITY_SQL = f"""WITH {_RUNS},
r AS (SELECT * FROM runs WHERE function_name IS NOT NULL AND runtime IS NOT NULL),
g AS (SELECT function_name, cpu_type, count(*) AS runs, avg(runtime) AS avg_runtime FROM r GROUP BY ALL),
f AS (SELECT function_name, avg(runtime) AS function_avg_runtime FROM r GROUP BY ALL)
SELECT g.*, f.function_avg_runtime,
  CASE WHEN f.function_avg_runtime = 0 THEN NULL ELSE g.avg_runtime / f.function_avg_runtime END AS ratio
FROM g JOIN f USING (function_name)"""

COMPARE_RUNTIMES_SQL = f"""WITH {_RUNS},
g AS (
  SELECT function_name,
    count(runtime) FILTER (WHERE lang = 'python') AS n_a, count(runtime) FILTER (WHERE lang = 'java') AS n_b,
    avg(runtime) FILTER (WHERE lang = 'python') AS mean_a, avg(runtime) FILTER (WHERE lang = 'java') AS mean_b,
    var_samp(runtime) FILTER (WHERE lang = 'python') AS var_a, var_samp(runtime) FILTER (WHERE lang = 'java') AS var_b
  FROM runs WHERE function_name IS NOT NULL GROUP BY function_name
)
SELECT *, CASE WHEN var_a = 0 AND var_b = 0 THEN NULL ELSE (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t,
  CASE WHEN var_a = 0 AND var_b = 0 THEN NULL ELSE power(var_a / n_a + var_b / n_b, 2)
    / (power(var_a / n_a, 2) / (n_a - 1) + power(var_b / n_b, 2) / (n_b - 1)) END AS df
FROM g WHERE n_a >= 2 AND n_b >= 2"""

CONTAINER_REUSE_BETWEEN_EXPERIMENTS_SQL = f"""WITH {_RUNS},
e AS (SELECT DISTINCT experiment FROM runs),
c AS (SELECT DISTINCT experiment, uuid FROM runs WHERE uuid IS NOT NULL),
h AS (SELECT DISTINCT experiment, vm_uptime FROM runs WHERE vm_uptime IS NOT NULL)
SELECT b.experiment AS base, x.experiment AS current,
  (SELECT count(*) FROM c WHERE c.experiment = x.experiment) AS containers,
  (SELECT count(*) FROM c WHERE c.experiment = x.experiment AND c.uuid IN
    (SELECT uuid FROM c c2 WHERE c2.experiment = b.experiment)) AS recycled,
  (SELECT count(*) FROM c WHERE c.experiment = x.experiment AND c.uuid NOT IN
    (SELECT uuid FROM c c2 WHERE c2.experiment = b.experiment)) AS new,
  (SELECT count(*) FROM h WHERE h.experiment = x.experiment) AS hosts,
  (SELECT count(*) FROM h WHERE h.experiment = x.experiment AND h.vm_uptime IN
    (SELECT vm_uptime FROM h h2 WHERE h2.experiment = b.experiment)) AS recycled_hosts
FROM e b, e x WHERE b.experiment <> x.experiment"""

RUNTIME_OVERLAP_BY_FUNCTION_MEMORY_SQL = f"""WITH {_RUNS},
good AS (
  SELECT record_id, function_name, function_memory, start_time AS s, end_time AS e FROM runs
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time
),
shared AS (
  SELECT a.record_id, sum(least(a.e, b.e) - greatest(a.s, b.s)) AS t, any_value(a.e - a.s) AS len
  FROM good a JOIN good b ON a.function_name IS NOT DISTINCT FROM b.function_name
    AND a.function_memory IS NOT DISTINCT FROM b.function_memory
    AND b.s < a.e AND b.e > a.s AND a.record_id <> b.record_id
  GROUP BY a.record_id
)
SELECT r.record_id, r.function_name, r.function_memory,
  CAST(coalesce({_half_even('CAST(t AS HUGEINT) * 100', 'len')}, 0) AS DECIMAL(38,2)) AS runtime_overlap
FROM runs r LEFT JOIN shared USING (record_id)"""

COST_BY_EXPERIMENT_SQL = f"""WITH {_RUNS}
SELECT experiment, count(*) AS runs,
  CAST(coalesce(sum({_cents('runtime')}), 0) * 0.01 AS DECIMAL(38,2)) AS total_runtime_ms,
  CAST({_half_even(f'coalesce(sum({_cents("runtime")} * CAST(function_memory AS HUGEINT) * 1667), 0)',
                   '1000000000000', 4)} AS DECIMAL(38,4)) AS cost,
  CAST({_half_even(f'coalesce(sum({_cents("runtime")} * 3008 * 1667), 0)', '1000000000000', 4)}
    AS DECIMAL(38,4)) AS cost_at_default_memory
FROM runs GROUP BY experiment"""

COLD_START_FLAG_AGREEMENT_SQL = f"""WITH {_RUNS},
c AS (
  SELECT function_name, function_memory, new_container AS reported,
    CAST(row_number() OVER (PARTITION BY uuid ORDER BY start_time IS NULL, start_time, file_path, record_id) = 1
      AS INT) AS cold
  FROM runs WHERE uuid IS NOT NULL
)
SELECT function_name, function_memory, count(*) AS runs, count(*) FILTER (WHERE cold = 1) AS cold_runs,
  count(*) FILTER (WHERE reported = 1) AS reported_cold_runs,
  count(*) FILTER (WHERE coalesce(reported = cold, false)) AS agreeing_runs,
  count(*) FILTER (WHERE coalesce(reported = cold, false)) / count(*) AS agreement
FROM c GROUP BY function_name, function_memory"""

EXPERIMENT_COMPACTION_SQL = """SELECT * FROM run_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY record_id) = 1"""

PAYLOAD_SIZE_EFFECT_SQL = f"""WITH {_RUNS},
r AS (SELECT function_name, CAST(length(payload) AS DOUBLE) AS c, runtime FROM runs WHERE runtime IS NOT NULL)
SELECT function_name, count(*) AS runs, avg(c) AS avg_payload_chars, corr(c, runtime) AS correlation,
  regr_slope(runtime, c) AS ms_per_char, regr_intercept(runtime, c) AS intercept_ms
FROM r GROUP BY function_name"""

_SAME_GROUP = """a.experiment IS NOT DISTINCT FROM b.experiment AND a.function_name IS NOT DISTINCT FROM b.function_name
  AND a.function_memory IS NOT DISTINCT FROM b.function_memory"""

BURST_SCALING_REPORT_SQL = f"""WITH {_RUNS},
used AS (SELECT * FROM runs WHERE end_time >= start_time),
reach AS (
  SELECT *, max(end_time) OVER (PARTITION BY experiment, function_name, function_memory ORDER BY start_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM used
),
placed AS (
  SELECT *, max(CASE WHEN busy_until IS NULL OR start_time - busy_until >= 5000 THEN start_time END)
    OVER (PARTITION BY experiment, function_name, function_memory ORDER BY start_time) AS burst_start
  FROM reach
),
active AS (
  SELECT a.record_id, a.experiment, a.function_name, a.function_memory, a.burst_start,
    count(*) FILTER (WHERE b.start_time <= a.start_time AND a.start_time < b.end_time) AS n
  FROM placed a JOIN placed b ON a.burst_start = b.burst_start AND {_SAME_GROUP}
  GROUP BY ALL
),
p AS (SELECT experiment, function_name, function_memory, burst_start, max(n) AS peak FROM active GROUP BY ALL),
g AS (
  SELECT experiment, function_name, function_memory, burst_start, max(end_time) AS burst_end, count(*) AS runs,
    count(DISTINCT uuid) AS containers, count(DISTINCT vm_uptime) AS hosts,
    count(*) FILTER (WHERE new_container = 1) AS cold_starts, avg(runtime) AS avg_runtime
  FROM placed GROUP BY ALL
)
SELECT a.*, peak FROM g a JOIN p b ON a.burst_start = b.burst_start AND {_SAME_GROUP}"""

FREEZE_THAW_REPORT_SQL = f"""WITH {_RUNS},
called AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY start_time IS NULL, start_time, file_path, record_id) = 1 AS cold
  FROM runs WHERE uuid IS NOT NULL
),
rested AS (
  SELECT *, {_LATENCY_CENTS} AS latency, start_time - max(end_time) OVER (
    PARTITION BY platform, function_region, lang, function_name, function_memory ORDER BY start_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rest
  FROM called WHERE start_time IS NOT NULL AND end_time IS NOT NULL
)
SELECT platform, lang,
  CASE WHEN rest IS NULL THEN 'first' WHEN rest < 0 THEN 'busy' WHEN rest < 300000 THEN 'under 5'
    WHEN rest < 900000 THEN '5 to 15' WHEN rest < 2700000 THEN '15 to 45' ELSE '45 and over' END AS band,
  count(*) AS runs, count(*) FILTER (WHERE cold) AS cold_runs, count(*) FILTER (WHERE cold) / count(*) AS cold_share,
  CAST(sum(latency) AS DOUBLE) / 100 / nullif(count(latency), 0) AS avg_latency
FROM rested GROUP BY ALL"""

HOST_CONTENTION_REPORT_SQL = f"""WITH {_RUNS},
used AS (
  SELECT *, {_NORMALIZED['cpu_steal_ms']} AS steal FROM runs WHERE vm_uptime IS NOT NULL AND end_time > start_time
),
met AS (
  SELECT a.record_id, count(*) - 1 AS neighbours
  FROM used a JOIN used b ON a.vm_uptime = b.vm_uptime AND a.start_time < b.end_time AND b.start_time < a.end_time
  GROUP BY a.record_id
),
g AS (
  SELECT function_name, function_memory, neighbours, count(*) AS runs, avg(runtime) AS avg_runtime,
    avg(steal) AS avg_cpu_steal_ms
  FROM used JOIN met USING (record_id) GROUP BY ALL
)
SELECT *, avg_runtime / nullif(max(avg_runtime) FILTER (WHERE neighbours = 0)
  OVER (PARTITION BY function_name, function_memory), 0) AS slowdown
FROM g"""
