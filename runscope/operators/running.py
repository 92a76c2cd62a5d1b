"""Running aggregates over an ordering within groups, without one window per group.

A window partitioned by the group key puts a whole group into one task. Run
telemetry has groups that hold a large share of all rows (one container, one
function, or no key at all), so ordered work is done in three steps instead:

1. range-partition the rows on (group, order) into balanced slices;
2. aggregate within each (slice, group) with an ordinary window;
3. add the totals of the group's earlier slices, taken from a table with one
   row per (slice, group), which is small and joined back on the slice key.

Range bounds come from a sample, so two evaluations of the same rows may
slice them differently. The sliced rows are therefore written once, as a
Parquet table in the cluster's checkpoint folder, and both the totals and the
join back read that copy. It also cuts lineage: a lost executor recomputes
from the copy, not from the upstream shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.session import scratch_folder

_SLICE = "_slice"
_GROUP = "_group"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Writes `df` to a new folder under the checkpoint root and reads it back."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    aggs: Mapping[str, tuple[str, Column]],
    *,
    exclusive: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Adds one column per entry of `aggs`: name -> (kind, expression), where kind is
    'sum' or 'max', aggregated over the rows of the same group up to this row in
    `order_by` (inclusive, or strictly before it when `exclusive`). The ordering
    should be total (end with a unique column) for results to be deterministic.
    Null group values form their own group."""
    group_struct = F.struct(*[F.col(c) for c in group_by]) if group_by else F.lit(0)
    keyed = df.withColumn(_GROUP, group_struct)
    keyed = keyed.repartitionByRange(_slices(df, slices), F.col(_GROUP), *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )

    local_w = Window.partitionBy(_SLICE, _GROUP).orderBy(*order_by)
    frame = local_w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    whole = Window.partitionBy(_SLICE, _GROUP)
    cols = {}
    for name, (kind, expr) in aggs.items():
        fn = F.sum if kind == "sum" else F.max
        cols[f"_loc_{name}"] = fn(expr).over(frame)
        cols[f"_tot_{name}"] = fn(expr).over(whole)
    local = materialize(keyed.withColumns(cols), "running")

    totals = local.groupBy(_SLICE, _GROUP).agg(
        *[F.first(f"_tot_{n}").alias(f"_tot_{n}") for n in aggs]
    )
    earlier = Window.partitionBy(_GROUP).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _SLICE,
        _GROUP,
        *[
            (F.sum if kind == "sum" else F.max)(f"_tot_{n}").over(earlier).alias(f"_off_{n}")
            for n, (kind, _) in aggs.items()
        ],
    )
    joined = local.join(offsets, [_SLICE, _GROUP], "left")
    outs = {}
    for name, (kind, _) in aggs.items():
        loc, off = F.col(f"_loc_{name}"), F.col(f"_off_{name}")
        if kind == "sum":
            outs[name] = F.when(loc.isNull() & off.isNull(), F.lit(None)).otherwise(
                F.coalesce(loc, F.lit(0)) + F.coalesce(off, F.lit(0))
            )
        else:
            outs[name] = F.greatest(loc, off)
    drop = [_SLICE, _GROUP] + [f"_{p}_{n}" for n in aggs for p in ("loc", "tot", "off")]
    return joined.withColumns(outs).drop(*drop)


def positions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "position",
    *,
    slices: int | None = None,
) -> DataFrame:
    """1-based position of each row within its group in `order_by` (row_number)."""
    out = running_aggregates(df, group_by, order_by, {name: ("sum", F.lit(1).cast("long"))}, slices=slices)
    return out.withColumn(name, F.col(name).cast("long"))
