"""Per-container and per-group sequences of runs: positions, cold starts and
idle gaps, all through the sliced running aggregates so that one busy
container or group never lands in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.labels import run_order_columns
from runscope.operators.running import positions, running_aggregates


def start_order() -> list[Column]:
    """Call order inside a container: start time (unknown last), path, id."""
    return [F.col("start_time").isNull(), F.col("start_time"), F.col("file_path"), F.col("record_id")]


def cold_starts(runs: DataFrame, container: str = "uuid") -> DataFrame:
    """Per run with a container: `invocation` = 1-based call number in the
    container, `new_container` = 1 on the first call."""
    owned = runs.filter(F.col(container).isNotNull())
    ranked = positions(owned, [container], start_order(), "invocation")
    return ranked.withColumn("new_container", (F.col("invocation") == 1).cast("int"))


def first_calls(runs: DataFrame, container: str = "uuid") -> DataFrame:
    """Per run with a container: `new_container` = 1 on the container's first
    call. Only the first call is needed, so this is an aggregate (min of the
    call order, reduced map-side for a busy container) joined back, with no
    numbering of the other calls."""
    owned = runs.filter(F.col(container).isNotNull())
    order = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(start_order())])
    firsts = owned.groupBy(container).agg(F.min(order).alias("_min")).select(
        F.col(container).alias("_c"), F.col("_min._o3").alias("_first_id")
    )
    joined = owned.join(firsts, owned[container] == firsts["_c"])
    return joined.withColumn("new_container", (F.col("record_id") == F.col("_first_id")).cast("int")).drop(
        "_c", "_first_id"
    )


def raw_by_group(runs: DataFrame, key: str, order: Sequence[Column] | None = None) -> DataFrame:
    """Surviving runs listed under each key value with their 1-based position
    in arrival order within the value."""
    return positions(runs, [key], list(order) if order is not None else run_order_columns(), "position")


def container_lifetime(runs: DataFrame, container: str = "uuid") -> DataFrame:
    """Per container: uses, first start, last end, span, longest idle gap
    between a call and all calls before it, and experiments served."""
    timed = runs.filter(
        F.col(container).isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    )
    order = [F.col("start_time"), F.col("file_path"), F.col("record_id")]
    gaps = running_aggregates(timed, [container], order, {"_busy_until": ("max", F.col("end_time"))}, exclusive=True)
    per = gaps.groupBy(container).agg(
        F.count(F.lit(1)).alias("uses"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.max(F.col("start_time") - F.col("_busy_until")).alias("_gap"),
        F.count_distinct("experiment").alias("experiments"),
    )
    return per.select(
        container,
        "uses",
        "first_start",
        "last_end",
        (F.col("last_end") - F.col("first_start")).alias("span_ms"),
        F.greatest(F.coalesce(F.col("_gap"), F.lit(0)), F.lit(0)).cast("long").alias("max_idle_ms"),
        "experiments",
    )
