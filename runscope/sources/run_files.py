"""Stored run result files: one JSON document per run, or a compacted table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from runscope.functions.json_maps import STRING_MAP, json_object_map, overlay
from runscope.functions.numeric import is_number_text
from runscope.operators.combine import once_per_record

# Declared schema of a stored run record. No read infers a schema.
RUN_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("experiment", StringType()),
        StructField("file_path", StringType()),
        StructField("lang", StringType()),
        StructField("version", StringType()),
        StructField("platform", StringType()),
        StructField("endpoint", StringType()),
        StructField("function_name", StringType()),
        StructField("function_memory", IntegerType()),
        StructField("function_region", StringType()),
        StructField("iteration", IntegerType()),
        StructField("run_id", IntegerType()),
        StructField("thread_id", IntegerType()),
        StructField("pipeline_stage", IntegerType()),
        StructField("uuid", StringType()),
        StructField("container_id", StringType()),
        StructField("vm_id", StringType()),
        StructField("vm_uptime", LongType()),
        StructField("new_container", IntegerType()),
        StructField("cpu_type", StringType()),
        StructField("cpu_model", StringType()),
        StructField("cpu_cores", IntegerType()),
        StructField("start_time", LongType()),
        StructField("end_time", LongType()),
        StructField("runtime", DoubleType()),
        StructField("round_trip_time", DoubleType()),
        StructField("framework_runtime", DoubleType()),
        StructField("user_runtime", DoubleType()),
        StructField("payload", StringType()),
        StructField("error", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("metrics", MapType(StringType(), StringType())),
        StructField("attrs", MapType(StringType(), StringType())),
    ]
)
RUN_COLUMNS = [f.name for f in RUN_SCHEMA.fields]
CORRUPT = "_corrupt_record"


# Run column -> the name under which probes and calling clients write it. A file
# may also use the column's own name.
PROBE_FIELDS = {
    "cpu_type": "cpuType",
    "cpu_model": "cpuModel",
    "cpu_cores": "cpuCores",
    "vm_uptime": "vmuptime",
    "vm_id": "vmID",
    "container_id": "containerID",
    "new_container": "newcontainer",
    "function_name": "functionName",
    "function_memory": "functionMemory",
    "function_region": "functionRegion",
    "round_trip_time": "roundTripTime",
    "framework_runtime": "frameworkRuntime",
    "user_runtime": "userRuntime",
    "start_time": "startTime",
    "end_time": "endTime",
    "run_id": "1_run_id",
    "thread_id": "2_thread_id",
    "pipeline_stage": "3_pipeline_stage",
}

# Fields with the probe's CPU and memory counters, which go into `metrics`.
METRIC_FIELD = r"(?i)^((cpu(user|usr|nice|kernel|krn|idle|iowait|irq|softirq|steal)|vmcpusteal|contextswitch(es)?|(major)?pagefaults)(delta)?|(total|free)memory)$"


def typed_field(text: Column, kind: DataType) -> Column:
    """A record field's text as a value of a column. Numeric text counts as a
    number, whole columns drop its fraction, and other text gives null."""
    if isinstance(kind, (IntegerType, LongType, DoubleType)):
        number = F.when(is_number_text(text), F.trim(text))
        return number.cast(kind) if isinstance(kind, DoubleType) else number.try_cast("decimal(38,6)").try_cast(kind)
    if isinstance(kind, MapType):
        return json_object_map(text)
    return text.try_cast(kind)


def other_fields(record: Column, names: Iterable[str]) -> Column:
    """The fields of a record apart from `names` and those without a value."""
    known = F.array(*map(F.lit, names))
    return F.map_filter(record, lambda name, value: value.isNotNull() & ~F.array_contains(known, name))


def records_of_files(files: DataFrame) -> DataFrame:
    """Run records from the texts of result files: `value`, `file` and
    `modified`. All fields are kept: known ones as run columns, counters in
    `metrics`, the rest in `attrs`.

    A file without a record id gets one from its content, so copies of it share
    their id. Where fields are missing, the experiment is the file's folder, with
    '-' turned into '_', and the landing time is when the file was written. If
    the text is not one JSON object, it is kept in the last column."""
    parsed = files.withColumn("record", json_object_map(F.col("value")))
    record, names = F.col("record"), [*RUN_COLUMNS, *PROBE_FIELDS.values()]
    found = {f.name: typed_field(F.coalesce(record[f.name], record[PROBE_FIELDS.get(f.name, f.name)]), f.dataType) for f in RUN_SCHEMA.fields}
    folder = F.regexp_replace(F.element_at(F.split("file", "/"), -2), "-", "_")
    empty, rest = F.create_map().cast(STRING_MAP), other_fields(record, names)
    metrics = F.map_filter(rest, lambda name, _: name.rlike(METRIC_FIELD))
    attrs = F.map_filter(rest, lambda name, _: ~name.rlike(METRIC_FIELD))
    found |= {
        "record_id": F.coalesce(found["record_id"], F.xxhash64("value")),
        "experiment": F.coalesce(found["experiment"], folder),
        "file_path": F.coalesce(found["file_path"], F.col("file")),
        "landed_at": F.coalesce(found["landed_at"], F.col("modified")),
        "metrics": overlay(F.coalesce(found["metrics"], empty), metrics),
        "attrs": F.when(found["attrs"].isNotNull() | (F.size(attrs) > 0), overlay(F.coalesce(found["attrs"], empty), attrs)),
    }
    return parsed.select("file", *(c.alias(name) for name, c in found.items()), F.when(record.isNull(), F.col("value")).alias(CORRUPT))


def result_file_texts(reader: DataFrameReader | DataStreamReader, path: str, multi_line: bool = True) -> DataFrame:
    """The JSON files under `path` (any Hadoop URI), a row for each, or for each
    line with `multi_line=False`."""
    files = reader.format("text").option("wholetext", multi_line).option("pathGlobFilter", "*.json").option("recursiveFileLookup", True).load(path)
    texts = files.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))
    return texts if multi_line else texts.where(F.trim("value") != "")


def _split_readable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return raw.where(F.col(CORRUPT).isNull()).select(*RUN_COLUMNS), raw.where(F.col(CORRUPT).isNotNull()).select("file", F.col(CORRUPT).alias("text"))


def read_run_files(spark: SparkSession, path: str, multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """(runs, unreadable files) from JSON result files under `path`, as
    `records_of_files` gives them. Copies of a file count once. Files that do not
    parse are listed apart, never fatal."""
    good, bad = _split_readable(records_of_files(result_file_texts(spark.read, path, multi_line)))
    return once_per_record(good), bad


def read_experiments(spark: SparkSession, root: str, multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """(runs, unreadable files) of every experiment folder under `root`: each
    run's `experiment` is the name of the folder holding its file, with '-'
    turned into '_'. One scan of the whole tree, not one job per folder. Copies
    within an experiment count once."""
    raw = records_of_files(result_file_texts(spark.read, root, multi_line))
    folder = F.element_at(F.split("file", "/"), -2)
    good, bad = _split_readable(raw.withColumn("experiment", F.regexp_replace(folder, "-", "_")))
    return good.dropDuplicates(["experiment", "record_id"]), bad


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table whose `experiment` is text as written. Read from partition
    names alone, an experiment called 007 would come back as the number 7."""
    found = spark.read.parquet(path)
    schema = StructType([StructField(f.name, StringType()) if f.name == "experiment" else f for f in found.schema.fields])
    return found if schema == found.schema else spark.read.schema(schema).parquet(path)


def read_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Run records from a compacted table (parquet) or JSON result files."""
    if fmt == "json":
        return read_run_files(spark, path)[0]
    return read_table(spark, path)


def load_experiment(runs: DataFrame, experiment: str, tags: dict[str, str]) -> DataFrame:
    """One experiment's records stamped with constant tags; a tag overwrites a
    field of the same name."""
    return runs.filter(F.col("experiment") == experiment).withColumns({k: F.lit(v) for k, v in tags.items()})
