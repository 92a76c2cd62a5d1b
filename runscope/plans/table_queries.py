"""Reports and transforms over the other captured tables: client responses,
probe captures, time marks, sales CSV lines and archived report documents.

Each query function takes a session and the folder holding the tables; the
`*_job` functions are the entry points that write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.operators.combine import once_per_record
from runscope.operators import report_archive, responses, sales, telemetry
from runscope.sinks.tables import folder_size, write_runs
from runscope.sinks.tables import write_sales_csv as write_sales_files
from runscope.sources.run_files import PROBE_FIELDS, RUN_SCHEMA, other_fields, typed_field
from runscope.sources.sales_files import read_sales_lines
from runscope.session import scratch_scope
from runscope.sources.tables import table


# ---- client responses -------------------------------------------------------------


def live_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run records decoded from captured client output, with call labels."""
    decoded = responses.decode(table(spark, folder, "call_responses"))
    return responses.runs_from_responses(decoded)


# Fields of a result file that become run columns of their own.
IMPORTED_COLUMNS = (
    "version", "lang", "platform", "uuid", "vm_id", "function_name", "cpu_type", "cpu_model",
    "function_memory", "new_container", "start_time", "end_time", "runtime",
)


def result_file_import(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured result as its function wrote it: known fields as typed run
    columns, all others in a map."""
    decoded = responses.decode(table(spark, folder, "call_responses")).where("record is not null")
    names = {c: PROBE_FIELDS.get(c, c) for c in IMPORTED_COLUMNS}
    known = [typed_field(F.col("record")[name], RUN_SCHEMA[c].dataType).alias(c) for c, name in names.items()]
    return decoded.select("call_id", *known, other_fields(F.col("record"), names.values()).alias("other_fields"))


def response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Captured client outputs that yield no valid run record, with the reason."""
    decoded = responses.decode(table(spark, folder, "call_responses").select("call_id", "cli", "body"))
    return responses.response_rejects(decoded)


def ingest_responses_job(spark: SparkSession, responses_df: DataFrame, out_dir: str) -> tuple[str, str]:
    """Decodes captured responses, writes valid runs and rejected calls as two
    tables, and returns their locations."""
    decoded = responses.decode(responses_df)
    runs_path, rejects_path = f"{out_dir}/runs", f"{out_dir}/rejects"
    responses.runs_from_responses(decoded).write.mode("overwrite").parquet(runs_path)
    responses.response_rejects(decoded).write.mode("overwrite").parquet(rejects_path)
    return runs_path, rejects_path


# ---- sales ----------------------------------------------------------------------------


def sales_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The sales transform over the uploaded CSV lines."""
    out, _ = sales.transform(table(spark, folder, "etl_lines"))
    return out.select(*sales.OUTPUT_COLUMNS)


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales figures per region, country, item type, channel and priority."""
    out, _ = sales.transform(table(spark, folder, "etl_lines"))
    return sales.summary(out)


def sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines that cannot be loaded, with the first rule each breaks."""
    return sales.rejects(sales.parse_lines(table(spark, folder, "etl_lines")))


def write_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The transformed sales rows as CSV lines with a header."""
    out, _ = sales.transform(table(spark, folder, "etl_lines"))
    return sales.csv_lines(out)


def sales_etl_job(spark: SparkSession, src: str, dst: str) -> tuple[str, int]:
    """Entry point: CSV files under `src` to '<stem>-et<ext>' files under `dst`,
    rejected lines to `dst/_rejects`; returns the output location and size."""
    with scratch_scope(spark):
        out, bad = sales.transform(read_sales_lines(spark, src))
        write_sales_files(out, dst, src)
        bad.write.mode("overwrite").parquet(f"{dst.rstrip('/')}/_rejects")
    return dst, folder_size(spark, dst)


# ---- probe captures and time marks ----------------------------------------------------------


def _captures(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "probe_captures")


def parse_cpu_stat(spark: SparkSession, folder: str) -> DataFrame:
    """CPU counters in ms per CPU line of each captured /proc/stat."""
    return telemetry.parse_cpu_stat(_captures(spark, folder))


def parse_cpu_info(spark: SparkSession, folder: str) -> DataFrame:
    """CPU description of each run from its captured /proc/cpuinfo."""
    return telemetry.parse_cpu_info(_captures(spark, folder))


def parse_memory(spark: SparkSession, folder: str) -> DataFrame:
    """Memory and page fault counters of each poll."""
    return telemetry.parse_memory(_captures(spark, folder))


def detect_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Hosting platform and identifiers of each run from its environment."""
    return telemetry.detect_platform(_captures(spark, folder))


def cpu_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """CPU time used during each probed run."""
    return telemetry.cpu_deltas(_captures(spark, folder))


def core_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """How busy each CPU core was between the probe's polls."""
    return telemetry.core_utilization(_captures(spark, folder))


def memory_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Page faults during each probed run."""
    return telemetry.memory_deltas(_captures(spark, folder))


def probe_capture_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """One enriched row per probed run."""
    return telemetry.probe_capture_enrichment(_captures(spark, folder))


def enrich_captures_job(spark: SparkSession, folder: str, out: str) -> str:
    """Writes the enriched runs as a table."""
    probe_capture_enrichment(spark, folder).write.mode("overwrite").parquet(out)
    return out


def phase_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Phase durations of each run from its time marks."""
    return telemetry.phase_timings(table(spark, folder, "time_marks"))


# ---- archived reports ---------------------------------------------------------------------


def report_history_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived report's mean times and cold starts, and its runtime against
    the report before."""
    return report_archive.report_trend(table(spark, folder, "report_files"))


def report_archive_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every archived report section as one long table."""
    return report_archive.split_reports(table(spark, folder, "report_files"))


def compact_runs_job(spark: SparkSession, runs_df: DataFrame, out: str) -> str:
    """Writes records once each into a table partitioned by experiment."""
    write_runs(once_per_record(runs_df), out)
    return out


