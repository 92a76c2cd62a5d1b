"""Labels and keys that reports attach to every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value of the all-runs group that every report carries.
ALL_RUNS_LABEL = "Final Results:"


def all_runs() -> Column:
    return F.lit(ALL_RUNS_LABEL)


def cpu_label(cpu_type: str = "cpu_type", cpu_model: str = "cpu_model") -> Column:
    """'<type> - Model <model>' when both are known, else the type (possibly null)."""
    t, m = F.col(cpu_type), F.col(cpu_model)
    return F.when(t.isNotNull() & m.isNotNull(), F.concat(t, F.lit(" - Model "), m)).otherwise(t)


def endpoint_label(endpoint: str = "endpoint", platform: str = "platform") -> Column:
    """The URL called, shown only when no platform is known."""
    return F.when(F.col(platform).isNull(), F.col(endpoint))


def run_order(end_time: str = "end_time") -> Column:
    """Arrival order of stored runs: end time ascending with unknown ends last,
    then result file path, then record id. Comparable as a struct, so the first
    run of a group is min() of this column."""
    return F.struct(
        F.col(end_time).isNull().alias("_no_end"),
        F.col(end_time).alias("_end"),
        F.col("file_path").alias("_path"),
        F.col("record_id").alias("_id"),
    )


def run_order_columns(end_time: str = "end_time") -> list[Column]:
    return [F.col(end_time).isNull(), F.col(end_time), F.col("file_path"), F.col("record_id")]


def host_tag(host: str, iteration: str) -> Column:
    """'<host>[<iteration>]', the per-iteration host key of a memory sweep."""
    return F.concat(F.col(host), F.lit("["), F.col(iteration).cast("string"), F.lit("]"))


def tenancy_label(first_cpu: Column, tenants: Column) -> Column:
    return F.concat(F.coalesce(first_cpu, F.lit("None")), F.lit(" - "), tenants.cast("string"))
