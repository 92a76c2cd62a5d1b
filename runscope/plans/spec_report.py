"""Reports that follow a table of specs, one for each experiment.

A spec is data here, not part of the plan: every run carries the spec of its
experiment, which decides by which columns it is grouped, which of its
attributes count and how. So all experiments are reported in one pass, and one
aggregation covers all numbers a run has, those in its maps included.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from runscope.functions.labels import all_runs, run_order_columns
from runscope.functions.numeric import half_even_ratio, is_number_text, latency
from runscope.operators.ordered import positions
from runscope.operators.overlap import runtime_overlap
from runscope.operators.pipelines import CHAIN, stage_running_totals
from runscope.operators.purge import purge, purge_flags
from runscope.operators.running import materialize
from runscope.plans.report import FIELD_COLUMNS
from runscope.sources.run_files import METRIC_FIELD, RUN_SCHEMA
from runscope.sources.tables import distinct_records, table, valid

ADDED = ("latency", "runtime_overlap", "runtime_pipeline", "round_trip_pipeline")
TEXTS = tuple(f.name for f in RUN_SCHEMA.fields if isinstance(f.dataType, StringType))
NUMBERS = tuple(f.name for f in RUN_SCHEMA.fields if isinstance(f.dataType, NumericType) and f.name != "record_id")
MAPS = ("metrics", "attrs")

SPEC_SCHEMA = (
    "spec_id long, experiment string, saved_at timestamp, groups array<string>, raw_groups array<string>, "
    "show_as_list array<string>, show_as_sum array<string>, ignore_from_all array<string>, ignore_from_groups array<string>, "
    "ignore_by_group array<struct<group_column: string, attribute: string>>, remove_duplicate_containers boolean, "
    "invalidators map<string,string>, overlap_filter string, warmup_buffer int"
)
# Decimals that sums are taken in: exact to ten places, for up to 10^28.
_NUMBER = "decimal(38,10)"
_MAP_ENTRY = r"^(metrics|attrs)\."


def spec_from_json(spark: SparkSession, experiment: str, text: str) -> DataFrame:
    """The report options of an experiment file as a table of one spec. Fields
    that are no run columns are looked up among the metrics or attributes."""

    def name(field: str) -> str:
        column = FIELD_COLUMNS.get(field, field)
        known = column in (*TEXTS, *NUMBERS, *ADDED, "record_id", "z_all")
        return column if known or "." in column else f"{'metrics' if re.match(METRIC_FIELD, column) else 'attrs'}.{column}"

    options: dict[str, Any] = json.loads(text)
    names = lambda key: [name(f) for f in options.get(key) or []]
    hidden: Mapping[str, list[str]] = options.get("ignoreByGroup") or {}
    by_group = [(name(g), name(f)) for g, fields in dict(hidden).items() for f in fields]
    invalid = {name(f): str(v) for f, v in dict(options.get("invalidators") or {}).items()}
    overlap = options.get("overlapFilter")
    lists = map(names, ("outputGroups", "outputRawOfGroup", "showAsList", "showAsSum", "ignoreFromAll", "ignoreFromGroups"))
    row = (0, experiment, None, *lists, by_group, bool(options.get("removeDuplicateContainers")), invalid, name(overlap) if overlap else None, int(options.get("warmupBuffer") or 0))
    return spark.createDataFrame([row], SPEC_SCHEMA)


def specs_in_force(specs: DataFrame) -> DataFrame:
    """The newest spec of each experiment, as `experiment` and `spec`. Missing
    options are empty."""
    newest = specs.groupBy("experiment").agg(F.max_by(F.struct(*specs.columns), F.struct("saved_at", "spec_id")).alias("s"))
    some = lambda c: F.array_compact(F.coalesce(F.col(f"s.{c}"), F.array().cast("array<string>")))
    lists = [F.array_distinct(some(c)).alias(c) for c in ("groups", "raw_groups", "show_as_list", "show_as_sum", "ignore_from_all", "ignore_from_groups")]
    by_group = F.coalesce("s.ignore_by_group", F.array().cast("array<struct<group_column: string, attribute: string>>"))
    return newest.select("experiment", F.struct(
        *lists, by_group.alias("ignore_by_group"),
        F.coalesce("s.remove_duplicate_containers", F.lit(False)).alias("remove_duplicate_containers"),
        F.coalesce("s.invalidators", F.create_map().cast("map<string,string>")).alias("invalidators"),
        F.col("s.overlap_filter").alias("overlap_filter"),
        F.coalesce("s.warmup_buffer", F.lit(0)).alias("warmup_buffer"),
    ).alias("spec"))


def named_value(name: Column, columns: list[str]) -> Column:
    """A run's value, as text, of the column, map entry or label that `name`
    names; null for any other name."""
    found = F.when(name == "z_all", all_runs())
    for c in columns:
        found = found.when(name == c, F.col(c).cast("string"))
    for m in MAPS:
        found = found.when(name.startswith(f"{m}."), F.col(m)[F.substring(name, F.lit(len(m) + 2), F.length(name))])
    return found


def number(value: Column) -> Column:
    """Numbers, and numbers written as text, as exact decimals."""
    return value.try_cast(_NUMBER)


def run_numbers(columns: list[str]) -> Column:
    """All numbers of a run as an array of `attribute` and `number`."""
    entry = lambda name, value: F.struct(name.alias("attribute"), number(value).alias("number"))

    def entries(m: str) -> Column:
        text = lambda e: F.when(is_number_text(e["value"]), F.trim(e["value"]))
        return F.transform(F.map_entries(F.coalesce(m, F.create_map().cast("map<string,string>"))), lambda e: entry(F.concat(F.lit(f"{m}."), e["key"]), text(e)))

    found = [F.array(*(entry(F.lit(c), F.col(c)) for c in columns)), *map(entries, MAPS)]
    return F.filter(F.concat(*found), lambda x: x["number"].isNotNull())


def with_report_columns(runs: DataFrame, columns: list[str]) -> DataFrame:
    """Runs with the columns that reports add: latency, overlap within the
    experiment (and the value its spec names), running totals of their chain."""
    same = runs.withColumn("_same", named_value(F.col("spec.overlap_filter"), columns))
    runs = runtime_overlap(same, ["experiment", "_same"]).withColumn("latency", latency())
    staged = runs.where("pipeline_stage is not null").select("record_id", "experiment", *CHAIN, "pipeline_stage", "file_path", "runtime", "round_trip_time")
    totals = stage_running_totals(staged, {"runtime_pipeline": "runtime", "round_trip_pipeline": "round_trip_time"}, ("experiment", *CHAIN))
    return runs.join(totals.select("record_id", "runtime_pipeline", "round_trip_pipeline"), "record_id", "left")


def surviving(runs: DataFrame, columns: list[str]) -> DataFrame:
    """Runs that neither rule of their spec removes. Both judge all runs."""
    container = F.when(F.col("spec.remove_duplicate_containers") & F.col("uuid").isNotNull(), F.struct("experiment", "uuid"))
    flagged = purge_flags(runs.withColumn("_container", container), container="_container")
    hit = lambda e: F.coalesce(F.lower(named_value(e["key"], columns)) == F.lower(e["value"]), F.lit(False))
    return purge(flagged.withColumn("invalid", F.exists(F.map_entries("spec.invalidators"), hit)))


def report_rows(records: DataFrame, specs: DataFrame) -> DataFrame:
    """The reports of all experiments that have a spec, in long form:
    `experiment`, `group_column`, `group_value`, `aggregate`, `attribute`, `item`
    and `value`.

    For each group there are its `uses`; an `avg` (2 places, half to even) or
    `sum` of every visible attribute with numbers; a `list` row for each distinct
    value of an attribute shown as a list; and, if asked for, a `run` row with the
    position of each run. Columns that no spec names are not read, unless they
    are numbers. Names that mean nothing have no effect."""
    current = specs_in_force(specs)
    lists = F.concat(*(f"spec.{c}" for c in ("groups", "show_as_list")), F.map_keys("spec.invalidators"), F.array("spec.overlap_filter"))
    # At most as many names as a run has columns.
    named = {r[0] for r in current.select(F.explode(lists).alias("c")).where(F.col("c").isin(*TEXTS, "record_id", "landed_at")).distinct().collect()}
    stored = [c for c in records.columns if c in {*NUMBERS, *MAPS, *named, "record_id", "experiment", "file_path", "uuid"}]
    # Specs are few, while one experiment may hold most runs.
    runs = distinct_records(valid(records).select(*stored)).join(F.broadcast(current), "experiment").where(~F.coalesce(F.col("iteration") < F.col("spec.warmup_buffer"), F.lit(False)))
    runs = materialize(runs, "spec-report")

    columns = [c for c in stored if c not in MAPS]
    kept = surviving(with_report_columns(runs, columns), [*columns, *ADDED])
    columns += ADDED
    attributes = [c for c in columns if c != "record_id" and c != "landed_at"]

    inside = lambda item, name: F.array_contains(F.col(f"spec.{name}"), item)
    visible = lambda a: ~inside(a, "ignore_from_all") & ~inside(a, "ignore_from_groups")
    numbers = F.filter(run_numbers([c for c in attributes if c in (*NUMBERS, *ADDED)]), lambda x: visible(x["attribute"]) & ~inside(x["attribute"], "show_as_list"))
    listed = F.filter("spec.show_as_list", lambda a: visible(a) & (a.isin(attributes) | a.rlike(_MAP_ENTRY)))
    items = F.transform(listed, lambda a: F.struct(a.alias("attribute"), named_value(a, attributes).alias("item")))
    known = F.filter("spec.groups", lambda g: g.isin([*columns, "z_all"]) | g.rlike(_MAP_ENTRY))
    groups = F.transform(known, lambda g: F.struct(
        g.alias("group_column"), named_value(g, columns).alias("group_value"), inside(g, "raw_groups").alias("raw"),
        F.transform(F.filter("spec.ignore_by_group", lambda h: h["group_column"] == g), lambda h: h["attribute"]).alias("hidden"),
    ))
    order = ["record_id", "end_time", "file_path"]
    grouped = kept.select("experiment", *order, "spec.show_as_sum", numbers.alias("numbers"), items.alias("items"), F.explode(groups).alias("g")).select("*", "g.*").drop("g")
    # A map entry that no run of the experiment has is no group.
    entries = runs.select("experiment", F.explode(F.filter("spec.groups", lambda g: g.rlike(_MAP_ENTRY))).alias("group_column"), *MAPS)
    met = entries.where(named_value(F.col("group_column"), []).isNotNull()).select("experiment", "group_column").distinct().withColumn("met", F.lit(True))
    grouped = grouped.join(F.broadcast(met), ["experiment", "group_column"], "left").where(~F.col("group_column").rlike(_MAP_ENTRY) | F.col("met"))
    grouped = materialize(grouped, "spec-report")
    key = ["experiment", "group_column", "group_value"]
    shown = lambda array: F.filter(array, lambda x: ~F.coalesce(F.array_contains("hidden", x["attribute"]), F.lit(False)))

    # The attribute without a name counts the runs.
    one = F.array(F.struct(F.lit(None).cast("string").alias("attribute"), F.lit(1).cast(_NUMBER).alias("number")))
    long = grouped.select(*key, "show_as_sum", F.explode(F.concat(one, shown("numbers"))).alias("x")).select(*key, "x.*", F.array_contains("show_as_sum", F.col("x.attribute")).alias("summed"))
    sums = long.groupBy(*key, "attribute", "summed").agg(F.sum("number").alias("total"), F.count("number").alias("n"))
    kind = F.when(F.col("attribute").isNull(), "uses").when(F.col("summed"), "sum").otherwise("avg")
    units = (F.col("total") * F.lit(10**10)).cast("decimal(38,0)")
    value = F.when(kind == "avg", half_even_ratio(units, F.col("n").cast("decimal(20,0)") * F.lit(10**10))).otherwise(F.col("total"))
    nothing = F.lit(None).cast("string")
    result = sums.select(*key, kind.alias("aggregate"), "attribute", nothing.alias("item"), value.cast("decimal(38,6)").alias("value"))

    lists = grouped.select(*key, F.explode(shown("items")).alias("x")).select(*key, F.lit("list").alias("aggregate"), "x.*").where("item is not null").distinct()
    ranked = positions(grouped.where("raw").select(*key, *order), key, run_order_columns(), "position")
    listed_runs = ranked.select(*key, F.lit("run").alias("aggregate"), nothing.alias("attribute"), F.col("record_id").cast("string").alias("item"), F.col("position").cast("decimal(38,6)").alias("value"))
    return result.unionByName(lists.withColumn("value", F.lit(None).cast("decimal(38,6)"))).unionByName(listed_runs)


def report_from_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The run report of every experiment as its stored spec asks."""
    return report_rows(table(spark, folder, "run_records"), table(spark, folder, "experiment_specs"))
