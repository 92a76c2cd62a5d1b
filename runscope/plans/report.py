"""The run report: a spec of group keys and options, applied to stored runs.

Order of evaluation: runs are deduplicated, overlap and latency are computed
over all runs, the raw section is taken, then the purge rules (judged on the
unpurged runs) remove runs before the group sections and footers. So overlap
includes runs that are later purged.

The report is a set of DataFrames (raw rows, one long table of group rows, the
footer counts); text appears only at the sink, where each section is written
as its own CSV folder, or rendered as one document for small reports.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from runscope.functions.labels import all_runs, cpu_label, host_tag, run_order_columns
from runscope.functions.numeric import latency
from runscope.operators.grouping import group_sections
from runscope.operators.overlap import runtime_overlap
from runscope.operators.purge import purge, purge_flags, report_counts
from runscope.operators.tenancy import with_tenancy
from runscope.session import scratch_scope
from runscope.sources.run_files import PROBE_FIELDS, read_runs
from runscope.sources.tables import distinct_records, valid


# Field names used in experiment files -> this library's column names.
FIELD_COLUMNS = {field: column for column, field in PROBE_FIELDS.items()} | {
    "zAll": "z_all",
    "runtimeOverlap": "runtime_overlap",
    "zTenancy[vmID]": "z_tenancy",
    "zTenancy[vmID[iteration]]": "z_tenancy_per_iteration",
}


@dataclass(frozen=True)
class ReportSpec:
    """What a report shows. Keys mirror the experiment files' report options."""

    output_groups: tuple[str, ...] = ()
    output_raw_of_group: tuple[str, ...] = ()
    # None: every numeric column that is not shown as a list or sum.
    averages: tuple[str, ...] | None = ("runtime", "round_trip_time", "latency", "runtime_overlap")
    show_as_sum: tuple[str, ...] = ("new_container",)
    show_as_list: Mapping[str, str] = field(default_factory=dict)
    ignore_from_all: tuple[str, ...] = ()
    ignore_from_groups: tuple[str, ...] = ()
    ignore_by_group: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    invalidators: Mapping[str, Any] = field(default_factory=dict)
    remove_duplicate_containers: bool = False
    overlap_filter: str | None = None
    compat: bool = False

    @staticmethod
    def from_json(text: str, columns: Mapping[str, str] | None = None) -> "ReportSpec":
        """Reads the camel-case options of an experiment file. Field names in
        the options are mapped to table columns by `columns` (default: the
        probe's record fields to this library's column names); other names are
        kept as they are."""
        names = FIELD_COLUMNS if columns is None else columns

        def col(name: str) -> str:
            return names.get(name, name)

        def cols(values) -> tuple[str, ...]:
            return tuple(col(v) for v in values or [])

        d = json.loads(text)
        lists = d.get("showAsList", [])
        by_group = d.get("ignoreByGroup") or {}
        if isinstance(by_group, list):
            by_group = {}
        return ReportSpec(
            output_groups=cols(d.get("outputGroups")),
            output_raw_of_group=cols(d.get("outputRawOfGroup")),
            averages=None,
            show_as_sum=cols(d.get("showAsSum")),
            show_as_list={col(c): f"{col(c)}_list" for c in lists} if isinstance(lists, list) else dict(lists),
            ignore_from_all=cols(d.get("ignoreFromAll")),
            ignore_from_groups=cols(d.get("ignoreFromGroups")),
            ignore_by_group={col(k): cols(v) for k, v in by_group.items()},
            invalidators={col(k): v for k, v in (d.get("invalidators", {}) or {}).items()},
            remove_duplicate_containers=bool(d.get("removeDuplicateContainers", False)),
            overlap_filter=col(d["overlapFilter"]) if d.get("overlapFilter") else None,
        )


def resolve_averages(spec: ReportSpec, runs: DataFrame) -> ReportSpec:
    """The spec with its averages listed. An attribute is shown once: as a list
    before a sum, as a sum before an average."""
    sums = tuple(c for c in spec.show_as_sum if c not in spec.show_as_list)
    if spec.averages is not None:
        return replace(spec, show_as_sum=sums)
    numeric = [f.name for f in runs.schema.fields if isinstance(f.dataType, NumericType) and f.name != "record_id"]
    return replace(spec, show_as_sum=sums, averages=tuple(c for c in numeric if c not in {*sums, *spec.show_as_list}))


def section_columns(columns: Sequence[str], spec: ReportSpec, group: str) -> list[str]:
    """The columns that a group's section shows: hiding an attribute hides its
    average, sum and list."""
    hidden = {*spec.ignore_from_all, *spec.ignore_from_groups, *spec.ignore_by_group.get(group, ())}
    gone = {name for c in hidden for name in (f"avg_{c}", f"sum_{c}", spec.show_as_list.get(c))}
    return [c for c in columns if c != "group_column" and c not in gone]


# Group keys made redundant by a more specific key: when any run carries the
# second column, the first is dropped from the groups (and, for the first two,
# from the value lists).
SUPERSEDED_BY = {"vm_uptime": "vm_id", "uuid": "container_id", "z_tenancy": "z_tenancy_per_iteration"}


def resolve_groups(spec: ReportSpec, runs: DataFrame) -> ReportSpec:
    """The spec with group keys that the runs lack removed (they give no
    section) and superseded keys removed. Which columns carry any value is
    found with one aggregate; only that one row reaches the driver."""
    wanted = [c for c in {*spec.output_groups, *SUPERSEDED_BY.values()} if c in runs.columns]
    present = runs.agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in wanted]).first() if wanted else None
    has = {c for c in wanted if present is not None and present[c]}
    if "z_tenancy_per_iteration" in spec.output_groups and "iteration" in runs.columns:
        has.add("z_tenancy_per_iteration")
    groups = [g for g in spec.output_groups if g in runs.columns or g in DERIVED]
    lists = dict(spec.show_as_list)
    for old, new in SUPERSEDED_BY.items():
        if new in has and old in groups:
            groups.remove(old)
            if old in ("vm_uptime", "uuid"):
                lists.pop(old, None)
    return replace(spec, output_groups=tuple(groups), show_as_list=lists)


# The standard report: groups by CPU type, memory size, platform and all runs,
# overlap within a function, nothing purged.
STANDARD_SPEC = ReportSpec(
    output_groups=("cpu_type", "function_memory", "platform", "z_all"),
    output_raw_of_group=("function_memory",),
    averages=("runtime", "round_trip_time", "latency", "runtime_overlap"),
    show_as_sum=("new_container",),
    show_as_list={"function_memory": "memory_list"},
    overlap_filter="function_name",
)


TENANCY_GROUPS = ("z_tenancy", "z_tenancy_per_iteration")
DERIVED = {"latency", "z_all", "cpu_label", "runtime_overlap", *TENANCY_GROUPS}


def needed_columns(spec: ReportSpec, available: list[str]) -> list[str] | None:
    """Stored columns the spec's group sections need (None: all, for raw rows)."""
    if spec.output_raw_of_group or spec.averages is None:
        return None
    cols = {"record_id", "version", "start_time", "end_time", "runtime", "round_trip_time", "cpu_type", "cpu_model",
            "vm_id", "iteration", "file_path"}
    cols |= set(spec.output_groups) | set(spec.averages) | set(spec.show_as_sum) | set(spec.show_as_list)
    cols |= set(spec.invalidators)
    if spec.overlap_filter:
        cols.add(spec.overlap_filter)
    if spec.remove_duplicate_containers:
        cols |= {"uuid", "file_path"}
    return [c for c in available if c in cols - DERIVED]


def prepare_runs(records: DataFrame, spec: ReportSpec, columns: list[str] | None = None) -> DataFrame:
    """Valid runs once each, with overlap, latency and the report labels."""
    if columns is not None:
        records = records.select(*columns)
    r = distinct_records(valid(records))
    by = [spec.overlap_filter] if spec.overlap_filter else []
    r = runtime_overlap(r, by)
    return r.withColumns({"latency": latency(), "z_all": all_runs(), "cpu_label": cpu_label()})


def group_report(records: DataFrame, spec: ReportSpec) -> DataFrame:
    """One row per (group_column, group_value) of each group key, over the
    runs that survive the purge rules."""
    r = prepare_runs(records, spec, needed_columns(replace(spec, output_raw_of_group=()), records.columns))
    spec = resolve_averages(spec, r)
    flagged = purge_flags(r, spec.invalidators, spec.remove_duplicate_containers)
    kept = add_tenancy(purge(flagged), spec)
    return group_sections(kept, spec.output_groups, spec.averages, spec.show_as_sum, spec.show_as_list,
                          compat=spec.compat)


def add_tenancy(kept: DataFrame, spec: ReportSpec) -> DataFrame:
    """Tenancy labels the spec asks for, counted over the runs that survive
    the purge: per host (vm_id) and per host and iteration."""
    if "z_tenancy" in spec.output_groups and "vm_id" in kept.columns:
        kept = with_tenancy(kept, F.col("vm_id"), "z_tenancy")
    if "z_tenancy_per_iteration" in spec.output_groups and {"vm_id", "iteration"} <= set(kept.columns):
        kept = with_tenancy(kept, host_tag("vm_id", "iteration"), "z_tenancy_per_iteration")
    return kept


def raw_section(runs: DataFrame, spec: ReportSpec, key: str | None = None, ordered: bool = True) -> DataFrame:
    """Runs with the report's visible columns (sorted by name), ordered by the
    group key, then arrival order (`ordered=False` leaves the order to a later
    sort on `raw_order_key`)."""
    hidden = set(spec.ignore_from_all) | {"metrics", "attrs"}
    cols = sorted(c for c in runs.columns if c not in hidden)
    if not ordered:
        return runs.select(*cols, raw_order_key(key).alias("_order"))
    order = ([F.col(key).asc_nulls_first()] if key else []) + run_order_columns()
    # Sort on the full rows (order columns may be hidden), then show the visible ones.
    return runs.orderBy(*order).select(*cols)


def raw_order_key(key: str | None = None) -> F.Column:
    """Text that sorts like (group key, arrival order): key nulls first, then
    end time with unknown ends last, file path and record id."""
    parts = [sort_text(F.col(key))] if key else []
    parts += [
        F.when(F.col("end_time").isNull(), F.lit("1")).otherwise(F.lit("0")),
        sort_text(F.col("end_time")),
        F.coalesce(F.col("file_path"), F.lit("")),
        sort_text(F.col("record_id")),
    ]
    return F.concat_ws("\u0001", *parts)


def report_tables(records: DataFrame, spec: ReportSpec, prepared: DataFrame | None = None) -> dict[str, DataFrame]:
    """All sections of a report as DataFrames, keyed by section name. Group
    keys the runs lack or that a more specific key supersedes give no section.
    `prepared` may hold the output of `prepare_runs` computed beforehand."""
    r = prepare_runs(records, spec) if prepared is None else prepared
    spec = resolve_averages(resolve_groups(spec, valid(records)), r)
    flagged = purge_flags(r, spec.invalidators, spec.remove_duplicate_containers)
    kept = add_tenancy(purge(flagged), spec)
    out: dict[str, DataFrame] = {"raw": raw_section(r, spec)}
    groups = group_sections(kept, spec.output_groups, spec.averages, spec.show_as_sum, spec.show_as_list,
                            compat=spec.compat)
    for g in spec.output_groups:
        section = groups.filter(F.col("group_column") == g).select(*section_columns(groups.columns, spec, g))
        section = section.orderBy(sort_text(F.col("group_value")))
        out[f"group_{g}"] = section
    for g in spec.output_raw_of_group:
        out[f"raw_{g}"] = raw_section(kept, spec, g)
    # Distinct values per group key among surviving runs (tenancy labels exist
    # only after the purge and are counted in their own sections).
    out["footer"] = report_counts(flagged, [g for g in spec.output_groups if g in flagged.columns])
    return out


def claimed_path(spark: SparkSession, path: str) -> str:
    """`path`, or `path-1`, `path-2`, ...: the first that neither exists nor is
    another job's. A small file beside it marks it as taken; creating that is
    atomic on file systems that lock or lease names, such as local ones and HDFS."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for n in count():
        target = jvm.org.apache.hadoop.fs.Path(f"{path}-{n}" if n else path)
        files = target.getFileSystem(conf)
        mark = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.taken")
        try:
            if not files.exists(target) and files.createNewFile(mark):
                return f"{path}-{n}" if n else path
        except Py4JJavaError:
            # Another job may have made the mark since; if not, nothing can be written here.
            if not files.exists(mark):
                raise


def write_report(records: DataFrame, spec: ReportSpec, out_dir: str) -> str:
    """Writes every section as a CSV folder with a header under a new report
    folder, and returns that folder."""
    target = claimed_path(records.sparkSession, out_dir.rstrip("/"))
    # Every section reads the prepared runs; they are kept for the job's
    # duration (spilling to disk as needed) and released at its end, with any
    # scratch copies the job made.
    with scratch_scope(records.sparkSession):
        prepared = prepare_runs(records, spec).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, df in report_tables(records, spec, prepared).items():
                df.write.mode("errorifexists").option("header", True).csv(f"{target}/{name}")
        finally:
            prepared.unpersist()
    return target


def run_report_job(spark: SparkSession, run_folder: str, spec: ReportSpec | str, out_dir: str,
                   fmt: str = "parquet") -> str:
    """Entry point: a folder of stored runs and a report spec (object or JSON
    text) to a new report folder."""
    if isinstance(spec, str):
        spec = ReportSpec.from_json(spec)
    return write_report(read_runs(spark, run_folder, fmt), spec, out_dir)


def sanitize(c: F.Column) -> F.Column:
    """A value as report text: ',' becomes ';', tab and newline are escaped,
    null prints as NONE."""
    text = F.coalesce(c.cast("string"), F.lit("NONE"))
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, ",", ";"), "\t", "\\\\t"), "\n", "\\\\n")


def _csv_line(cols: Sequence[str]) -> F.Column:
    """Sanitized cells joined by ','."""
    return F.concat_ws(",", *[sanitize(F.col(c)) for c in cols])


_PLAIN_NUMBER = r"^-?[0-9]{1,18}([.][0-9]{1,6})?$"


def sort_text(c: F.Column) -> F.Column:
    """Text whose order is the natural order of the value: numbers (also
    numbers written as text) first and by value, then other text, nulls first."""
    text = c.cast("string")
    shifted = (text.try_cast("decimal(38,6)") + F.lit(10**18)).cast("decimal(38,6)")
    number = F.lpad(shifted.cast("string"), 40, "0")
    return (
        F.when(text.isNull(), F.lit(""))
        .when(text.rlike(_PLAIN_NUMBER), F.concat(F.lit("0"), number))
        .otherwise(F.concat(F.lit("1"), text))
    )


def report_document(records: DataFrame, spec: ReportSpec, title: str = "Run report") -> DataFrame:
    """The whole report as one text document: rows (section_no, part, sort_key,
    line) that, sorted, give the preamble, raw runs, group sections and
    footers. No ordering is done here; a sink sorts with a distributed sort
    (`orderBy`) and writes the lines in that order.

    All group sections come from one pass over the long group table: each
    row's section and visible columns are chosen by its group column."""
    spark = records.sparkSession
    r = prepare_runs(records, spec)
    spec = resolve_averages(resolve_groups(spec, valid(records)), r)
    flagged = purge_flags(r, spec.invalidators, spec.remove_duplicate_containers)
    kept = add_tenancy(purge(flagged), spec)
    groups = group_sections(kept, spec.output_groups, spec.averages, spec.show_as_sum, spec.show_as_list,
                            compat=spec.compat)
    schema = "section_no int, part int, sort_key string, line string"
    pre = [title, f"groups={';'.join(spec.output_groups)} overlap={spec.overlap_filter or 'none'}"]
    heads = [(0, i, "", t) for i, t in enumerate(pre)]
    bodies: list[DataFrame] = []

    def add(no: int, name: str, df: DataFrame) -> None:
        cols = [c for c in df.columns if c != "_order"]
        heads.extend([(no, 0, "", f"{name}:"), (no, 1, "", ",".join(cols))])
        key = F.col("_order") if "_order" in df.columns else sort_text(F.col(cols[0]))
        bodies.append(df.select(
            F.lit(no).alias("section_no"), F.lit(2).alias("part"),
            F.concat(key, F.lit("\u0000"), _csv_line(cols)).alias("sort_key"),
            _csv_line(cols).alias("line"),
        ))

    add(1, "raw", raw_section(r, spec, ordered=False))
    section_of = F.lit(None).cast("int")
    line_of = F.lit(None).cast("string")
    for i, g in enumerate(spec.output_groups):
        cols = section_columns(groups.columns, spec, g)
        heads.extend([(2 + i, 0, "", f"group_{g}:"), (2 + i, 1, "", ",".join(cols))])
        section_of = F.when(F.col("group_column") == g, F.lit(2 + i)).otherwise(section_of)
        line_of = F.when(F.col("group_column") == g, _csv_line(cols)).otherwise(line_of)
    if spec.output_groups:
        bodies.append(groups.select(
            section_of.alias("section_no"), F.lit(2).alias("part"),
            F.concat(sort_text(F.col("group_value")), F.lit("\u0000"), line_of).alias("sort_key"),
            line_of.alias("line"),
        ))
    no = 2 + len(spec.output_groups)
    for g in spec.output_raw_of_group:
        add(no, f"raw_{g}", raw_section(kept, spec, g, ordered=False))
        no += 1
    add(no, "footer", report_counts(flagged, [g for g in spec.output_groups if g in flagged.columns]))
    out = spark.createDataFrame(heads, schema)
    for b in bodies:
        out = out.unionByName(b)
    return out


def write_document(doc: DataFrame, path: str) -> str:
    """Writes a rendered document as text lines in order, never overwriting."""
    target = claimed_path(doc.sparkSession, path.rstrip("/"))
    doc.orderBy("section_no", "part", "sort_key").select("line").write.mode("errorifexists").text(target)
    return target
