"""First runs of groups in arrival order, as aggregates rather than windows.

`min` of an order struct is a partial (map-side) aggregate, so a group that
holds a large share of the rows is reduced before the shuffle instead of being
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.labels import run_order


def first_by_order(
    df: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    order: Column | None = None,
    prefix: str = "first_",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per key: the `carry` columns of the first row in `order` (default: run
    order), as `<prefix><column>`, plus `uses` = rows of the key and any
    `extra` aggregates, all in one aggregation."""
    order = run_order() if order is None else order
    packed = F.struct(order.alias("_o"), *[F.col(c).alias(c) for c in carry])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_first"), F.count(F.lit(1)).alias("uses"), *extra)
    names = [c for c in agg.columns if c not in (*keys, "_first", "uses")]
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(f"{prefix}{c}") for c in carry], "uses", *names)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` where null equals null, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])
