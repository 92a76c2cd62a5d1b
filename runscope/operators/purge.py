"""Removing runs from a report: invalidator rules and repeated containers.

Both rules judge the unpurged runs, so an invalid first run still claims its
container, and a run hit by both rules counts once as removed but twice as a
rule hit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.operators.firsts import first_by_order


def invalidator_hit(invalidators: Mapping[str, Any]) -> Column:
    """True when any listed column equals its value, compared as text without case."""
    hit = F.lit(False)
    for c, v in invalidators.items():
        text = str(v).lower() if not isinstance(v, bool) else str(v).lower()
        hit = hit | F.coalesce(F.lower(F.col(c).cast("string")) == F.lit(text), F.lit(False))
    return hit


def purge_flags(
    runs: DataFrame,
    invalidators: Mapping[str, Any] | None = None,
    remove_duplicate_containers: bool = True,
    container: str = "uuid",
    order: Column | None = None,
) -> DataFrame:
    """Adds `invalid` and `duplicate` flags. A run is a duplicate when its
    container served an earlier run (run order by default)."""
    flagged = runs.withColumn("invalid", invalidator_hit(invalidators or {}))
    if not remove_duplicate_containers:
        return flagged.withColumn("duplicate", F.lit(False))
    firsts = first_by_order(
        runs.filter(F.col(container).isNotNull()), [container], ["record_id"], order
    ).select(F.col(container).alias("_c"), F.col("first_record_id").alias("_first"))
    # Runs without a container get keys of their own, so they spread over all tasks.
    flagged = flagged.withColumn("_key", F.when(F.col(container).isNull(), F.xxhash64("record_id")).otherwise(F.xxhash64(container)))
    firsts = firsts.withColumn("_first_key", F.xxhash64("_c"))
    joined = flagged.join(firsts, (flagged["_key"] == firsts["_first_key"]) & (flagged[container] == firsts["_c"]), "left")
    return joined.withColumn(
        "duplicate", F.col("_first").isNotNull() & (F.col("_first") != F.col("record_id"))
    ).drop("_c", "_first", "_key", "_first_key")


def purge(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~F.col("invalid") & ~F.col("duplicate")).drop("invalid", "duplicate")


def count_distinct_with_null(c: str) -> Column:
    """Distinct values, null counting as one value when present."""
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def report_counts(flagged: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Footer counts: successful runs, removed runs, rule hits and the distinct
    values of each group key among surviving runs."""
    inv, dup = F.col("invalid"), F.col("duplicate")
    kept = ~inv & ~dup
    aggs = [
        F.count(F.lit(1)).alias("successful_runs"),
        F.count_if(inv | dup).alias("removed_runs"),
        (F.count_if(inv) + F.count_if(dup)).alias("rule_hits"),
    ]
    for g in group_columns:
        v = F.when(kept, F.col(g))
        aggs.append(
            (
                F.count_distinct(v)
                + F.coalesce(F.max(F.when(kept & F.col(g).isNull(), 1)), F.lit(0))
            ).cast("long").alias(f"distinct_{g}")
        )
    return flagged.agg(*aggs)
