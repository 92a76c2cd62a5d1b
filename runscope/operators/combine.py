"""Pooling run sets: iterations of a memory sweep and separate experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions.labels import host_tag


def union_experiments(parts: Sequence[DataFrame]) -> DataFrame:
    """Runs of several experiments as one run set; a column missing from one
    part is null there."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def once_per_record(runs: DataFrame) -> DataFrame:
    """Each stored record once. Records without an id aren't known to be copies
    of each other, so all of them stay."""
    named = runs.where(F.col("record_id").isNotNull()).dropDuplicates(["record_id"])
    return named.unionByName(runs.where(F.col("record_id").isNull()))


def combine_iterations(iterations: Sequence[DataFrame | None], warmup: int = 0, host: str = "vm_id") -> DataFrame:
    """Union of the iterations with 0-based index at least `warmup`, skipping
    failed ones (None); each run gets `iteration` and `vm_iteration` =
    '<host>[<iteration>]'."""
    kept = [
        df.withColumn("iteration", F.lit(i)).withColumn("vm_iteration", host_tag(host, "iteration"))
        for i, df in enumerate(iterations)
        if df is not None and i >= warmup
    ]
    if not kept:
        raise ValueError("no iteration left after the warm-up")
    return union_experiments(kept)
