"""Reference SQL for queries over sales lines, time marks and probe captures,
written independently of the DataFrame code so tests can compare the two."""

from __future__ import annotations

_SALES_PARSED = r"""l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM etl_lines
),
b AS (SELECT *, string_split(t, ',') AS f FROM l WHERE NOT starts_with(t, 'Region,Country,')),
typed AS (
  SELECT file_name, line_no, line, len(f) = 14 AS count_ok,
    f[1] AS region, f[2] AS country, f[3] AS item_type, f[4] AS sales_channel, f[5] AS order_priority,
    CASE WHEN regexp_full_match(f[6], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(f[6], '%m/%d/%Y') AS DATE) END
      AS order_date,
    CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(f[8], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(f[8], '%m/%d/%Y') AS DATE) END
      AS ship_date,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS units_sold,
    CASE WHEN regexp_full_match(f[10], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[10] AS DECIMAL(18,2)) END
      AS unit_price,
    CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[11] AS DECIMAL(18,2)) END
      AS unit_cost,
    CASE WHEN regexp_full_match(f[12], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[12] AS DECIMAL(18,2)) END
      AS total_revenue,
    CASE WHEN regexp_full_match(f[13], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[13] AS DECIMAL(18,2)) END
      AS total_cost,
    CASE WHEN regexp_full_match(f[14], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[14] AS DECIMAL(18,2)) END
      AS total_profit
  FROM b
),
judged AS (
  SELECT *, CASE
    WHEN NOT count_ok THEN 'field_count'
    WHEN order_id IS NULL OR units_sold IS NULL OR unit_price IS NULL OR unit_cost IS NULL OR total_revenue IS NULL
      OR total_cost IS NULL OR total_profit IS NULL THEN 'bad_number'
    WHEN order_date IS NULL OR ship_date IS NULL THEN 'bad_date'
    WHEN total_revenue = 0 THEN 'zero_revenue'
  END AS reason
  FROM typed
)"""

SALES_ETL_SQL = f"""WITH {_SALES_PARSED},
firsts AS (
  SELECT * FROM judged WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) = 1
),
cents AS (
  SELECT *, CAST(round(total_profit * 100) AS HUGEINT) * 100 AS num, CAST(round(total_revenue * 100) AS HUGEINT) AS den
  FROM firsts
)
SELECT region, country, item_type, sales_channel,
  CASE order_priority WHEN 'L' THEN 'Low' WHEN 'M' THEN 'Medium' WHEN 'H' THEN 'High' WHEN 'C' THEN 'Critical'
    ELSE '' END AS order_priority,
  order_date, order_id, ship_date, units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit,
  CAST(ship_date - order_date AS INT) AS order_processing_time,
  CAST(sign(num) * sign(den) * ((abs(num) * 2 + abs(den)) // (2 * abs(den))) * 0.01 AS DECIMAL(18,2)) AS gross_margin
FROM cents"""

SALES_REJECTS_SQL = f"""WITH {_SALES_PARSED}
SELECT file_name, line_no, reason, line FROM judged WHERE reason IS NOT NULL"""

PHASE_TIMINGS_SQL = """WITH m AS (SELECT record_id, mark, min(ts) AS ts FROM time_marks GROUP BY record_id, mark)
SELECT record_id,
  min(ts) FILTER (WHERE mark = 'probe_done') - min(ts) FILTER (WHERE mark = 'start') AS framework_runtime,
  min(ts) FILTER (WHERE mark = 'user_done') - min(ts) FILTER (WHERE mark = 'probe_done') AS user_runtime,
  min(ts) FILTER (WHERE mark = 'deltas_done') - min(ts) FILTER (WHERE mark = 'user_done') AS framework_runtime_deltas,
  min(ts) FILTER (WHERE mark = 'finish') - min(ts) FILTER (WHERE mark = 'start') AS runtime,
  min(ts) FILTER (WHERE mark = 'download_done') - min(ts) FILTER (WHERE mark = 'start') AS download_done
FROM m GROUP BY record_id"""

MEMORY_DELTAS_SQL = r"""WITH p AS (
  SELECT DISTINCT record_id, poll_ts,
    TRY_CAST(nullif(regexp_extract(vmstat, '(?m)^pgfault\s+(\d+)', 1), '') AS BIGINT) AS pf,
    TRY_CAST(nullif(regexp_extract(vmstat, '(?m)^pgmajfault\s+(\d+)', 1), '') AS BIGINT) AS mpf
  FROM probe_captures
)
SELECT record_id,
  CASE WHEN count(*) >= 2 THEN arg_max(pf, poll_ts) - arg_min(pf, poll_ts) END AS page_faults,
  CASE WHEN count(*) >= 2 THEN arg_max(mpf, poll_ts) - arg_min(mpf, poll_ts) END AS major_page_faults,
  count(*) < 2 AS delta_error
FROM p GROUP BY record_id"""

_POLLS = """p AS (SELECT DISTINCT ON (record_id, poll_ts) * FROM probe_captures)"""

PARSE_MEMORY_SQL = rf"""WITH {_POLLS}
SELECT record_id, poll_ts,
  TRY_CAST(nullif(regexp_extract(meminfo, '(?m)^MemTotal:\s*(\d+)', 1), '') AS BIGINT) AS total_memory_kb,
  TRY_CAST(nullif(regexp_extract(meminfo, '(?m)^MemFree:\s*(\d+)', 1), '') AS BIGINT) AS free_memory_kb,
  TRY_CAST(nullif(regexp_extract(vmstat, '(?m)^pgfault\s+(\d+)', 1), '') AS BIGINT) AS page_faults,
  TRY_CAST(nullif(regexp_extract(vmstat, '(?m)^pgmajfault\s+(\d+)', 1), '') AS BIGINT) AS major_page_faults
FROM p"""

CPU_DELTAS_SQL = rf"""WITH {_POLLS},
t AS (
  SELECT record_id, poll_ts,
    regexp_split_to_array(trim(regexp_extract(stat, '(?m)^cpu\s+([^\n]*)', 1)), '\s+') AS w,
    TRY_CAST(nullif(regexp_extract(stat, '(?m)^ctxt\s+(\d+)', 1), '') AS BIGINT) AS ctxt
  FROM p
),
fl AS (
  SELECT record_id, count(*) AS polls, arg_min(w, poll_ts) AS fw, arg_max(w, poll_ts) AS lw,
    arg_min_null(ctxt, poll_ts) AS fc, arg_max_null(ctxt, poll_ts) AS lc
  FROM t GROUP BY record_id
)
SELECT record_id,
  CASE WHEN polls >= 2 THEN (TRY_CAST(lw[1] AS BIGINT) - TRY_CAST(fw[1] AS BIGINT)) * 10 END AS cpu_user_ms,
  CASE WHEN polls >= 2 THEN (TRY_CAST(lw[2] AS BIGINT) - TRY_CAST(fw[2] AS BIGINT)) * 10 END AS cpu_nice_ms,
  CASE WHEN polls >= 2 THEN (TRY_CAST(lw[3] AS BIGINT) - TRY_CAST(fw[3] AS BIGINT)) * 10 END AS cpu_kernel_ms,
  CASE WHEN polls >= 2 THEN (TRY_CAST(lw[4] AS BIGINT) - TRY_CAST(fw[4] AS BIGINT)) * 10 END AS cpu_idle_ms,
  CASE WHEN polls >= 2 THEN (TRY_CAST(lw[5] AS BIGINT) - TRY_CAST(fw[5] AS BIGINT)) * 10 END AS cpu_iowait_ms,
  CASE WHEN polls >= 2 THEN (TRY_CAST(lw[6] AS BIGINT) - TRY_CAST(fw[6] AS BIGINT)) * 10 END AS cpu_irq_ms,
  CASE WHEN polls >= 2 THEN (TRY_CAST(lw[7] AS BIGINT) - TRY_CAST(fw[7] AS BIGINT)) * 10 END AS cpu_softirq_ms,
  CASE WHEN polls >= 2 THEN (TRY_CAST(lw[8] AS BIGINT) - TRY_CAST(fw[8] AS BIGINT)) * 10 END AS cpu_steal_ms,
  CASE WHEN polls >= 2 THEN lc - fc END AS context_switches,
  polls < 2 AS delta_error
FROM fl"""

DETECT_PLATFORM_SQL = r"""WITH e AS (
  SELECT record_id, arg_min(env, poll_ts) AS env, arg_min_null(cgroup, poll_ts) AS cgroup
  FROM probe_captures WHERE env IS NOT NULL GROUP BY record_id
),
k AS (
  SELECT record_id, env, cgroup, CASE
    WHEN map_contains(env, 'AWS_LAMBDA_LOG_STREAM_NAME') THEN 1
    WHEN map_contains(env, 'X_GOOGLE_FUNCTION_NAME') THEN 2
    WHEN map_contains(env, '__OW_ACTION_NAME') THEN 3
    WHEN map_contains(env, 'CONTAINER_NAME') THEN 4
    WHEN map_contains(env, 'KUBERNETES_SERVICE_PORT_HTTPS') THEN 5
    ELSE 6 END AS r
  FROM e
)
SELECT record_id,
  ['AWS Lambda', 'Google Cloud Functions', 'IBM Cloud Functions', 'Azure Functions', 'OpenFaaS EKS',
   'Unknown Platform'][r] AS platform,
  CASE r WHEN 1 THEN env['AWS_LAMBDA_FUNCTION_NAME'] WHEN 2 THEN env['X_GOOGLE_FUNCTION_NAME']
    WHEN 3 THEN env['__OW_ACTION_NAME'] WHEN 4 THEN env['WEBSITE_SITE_NAME'] END AS function_name,
  TRY_CAST(CASE r WHEN 1 THEN env['AWS_LAMBDA_FUNCTION_MEMORY_SIZE'] WHEN 2 THEN env['X_GOOGLE_FUNCTION_MEMORY_MB'] END
    AS INT) AS function_memory,
  CASE r WHEN 1 THEN env['AWS_REGION'] WHEN 2 THEN env['X_GOOGLE_FUNCTION_REGION'] WHEN 3 THEN env['__OW_API_HOST']
    WHEN 4 THEN env['Location'] END AS function_region,
  CASE r WHEN 1 THEN env['AWS_LAMBDA_LOG_STREAM_NAME'] WHEN 4 THEN env['CONTAINER_NAME'] END AS container_id,
  CASE WHEN r = 1 THEN nullif(regexp_extract(cgroup, 'sandbox-root-(.{6})', 1), '') END AS vm_id
FROM k"""

REPORT_ARCHIVE_SPLIT_SQL = r"""WITH s AS (
  SELECT file_name, unnest(regexp_split_to_array(regexp_replace(content, '^\n+|\n+$', '', 'g'), '\n(\n)+')) AS sec
  FROM report_files
),
d AS (
  SELECT file_name, replace(string_split(sec, E'\n')[1], ':', '') AS section,
    list_filter(string_split(sec, E'\n'), lambda x: contains(x, ',')) AS data
  FROM s
),
r AS (
  SELECT file_name, section, string_split(data[1], ',') AS header,
    unnest(data[2:]) AS row, generate_subscripts(data[2:], 1) AS row_no
  FROM d WHERE len(data) >= 2
),
c AS (
  SELECT file_name, section, row_no, header, unnest(string_split(row, ',')) AS value,
    generate_subscripts(string_split(row, ','), 1) AS pos
  FROM r
)
SELECT file_name, section, CAST(row_no AS INT) AS row_no, header[pos] AS column_name, value
FROM c WHERE pos <= len(header)"""

SALES_SUMMARY_SQL = f"""WITH s AS ({SALES_ETL_SQL}),
g AS (
  SELECT 'region' AS group_column, region AS group_value, * FROM s
  UNION ALL SELECT 'country', country, * FROM s
  UNION ALL SELECT 'item_type', item_type, * FROM s
  UNION ALL SELECT 'sales_channel', sales_channel, * FROM s
  UNION ALL SELECT 'order_priority', order_priority, * FROM s
  UNION ALL SELECT 'all', 'all', * FROM s
),
t AS (
  SELECT group_column, group_value, count(*) AS orders, CAST(sum(units_sold) AS BIGINT) AS units_sold,
    CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(total_cost) AS DECIMAL(38,2)) AS total_cost,
    CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_profit, avg(order_processing_time) AS avg_processing_days,
    CAST(sum(total_profit) * 100 AS HUGEINT) * 100 AS num, CAST(sum(total_revenue) * 100 AS HUGEINT) AS den
  FROM g GROUP BY ALL
)
SELECT * EXCLUDE (num, den), CASE WHEN den <> 0 THEN
  CAST(sign(num) * sign(den) * ((abs(num) * 2 + abs(den)) // (2 * abs(den))) * 0.01 AS DECIMAL(38,2)) END AS gross_margin
FROM t"""

CORE_UTILIZATION_SQL = r"""WITH p AS (SELECT DISTINCT record_id, poll_ts, stat FROM probe_captures),
l AS (SELECT record_id, poll_ts, unnest(string_split(stat, chr(10))) AS line FROM p),
w AS (SELECT record_id, poll_ts, regexp_split_to_array(trim(line), '\s+') AS f FROM l),
c AS (
  SELECT record_id, poll_ts, f[1] AS cpu, list_transform(range(2, 10), lambda i: TRY_CAST(f[i] AS BIGINT)) AS v
  FROM w WHERE starts_with(f[1], 'cpu')
),
d AS (
  SELECT record_id, cpu, lag(poll_ts) OVER o AS from_ts, poll_ts AS to_ts, v, lag(v) OVER o AS u
  FROM c WINDOW o AS (PARTITION BY record_id, cpu ORDER BY poll_ts)
),
x AS (SELECT *, list_transform(range(1, 9), lambda i: v[i] - u[i]) AS x FROM d WHERE from_ts IS NOT NULL),
t AS (SELECT *, CASE WHEN len(list_filter(x, lambda e: e >= 0)) = 8 THEN nullif(list_sum(x), 0) END AS total FROM x)
SELECT record_id, cpu, from_ts, to_ts, (x[1] + x[2] + x[3] + x[6] + x[7]) / total AS busy_share,
  (x[4] + x[5]) / total AS idle_share, x[8] / total AS steal_share
FROM t"""
