"""Chained calls: running totals across pipeline stages and stage inputs.

A chain is one (iteration, run, thread) of a pipeline experiment; its runs are
its stages. Chains are short, so a window partitioned by chain spreads the
work over many small partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions.json_maps import json_object_map, overlay

CHAIN = ("iteration", "run_id", "thread_id")


def chain_order() -> list[Column]:
    return [F.col("pipeline_stage"), F.col("file_path"), F.col("record_id")]


def rounded2(c: str) -> Column:
    """round(value, 2) half to even on the value as written."""
    return F.bround(F.col(c).cast("decimal(38,6)"), 2).cast("decimal(38,2)")


def stage_running_totals(
    runs: DataFrame, columns: Mapping[str, str], chain: Sequence[str] = CHAIN
) -> DataFrame:
    """Adds, per output name -> input column, the running sum of the rounded
    values over the chain's stages so far. A null value restarts the sum: runs
    before the most recent null are not counted, and a null run gets null."""
    w = Window.partitionBy(*chain).orderBy(*chain_order())
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = runs
    for name, c in columns.items():
        seg = f"_seg_{name}"
        out = out.withColumn(seg, F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).over(upto))
        seg_w = Window.partitionBy(*chain, seg).orderBy(*chain_order()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        out = out.withColumn(
            name, F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.sum(rounded2(c)).over(seg_w)).cast("decimal(38,2)")
        ).drop(seg)
    return out


def chain_summary(totals: DataFrame, columns: Mapping[str, str], chain: Sequence[str] = CHAIN) -> DataFrame:
    """Per chain: stages, first and last stage, and each running total at the
    chain's last run."""
    last = F.max(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(chain_order())], *[F.col(n) for n in columns]))
    agg = totals.groupBy(*chain).agg(
        F.count(F.lit(1)).alias("stages"),
        F.min("pipeline_stage").alias("first_stage"),
        F.max("pipeline_stage").alias("last_stage"),
        last.alias("_last"),
    )
    return agg.select(*chain, "stages", "first_stage", "last_stage", *[F.col(f"_last.{n}").alias(n) for n in columns])


def stage_inputs(
    runs: DataFrame,
    transitions: Mapping[str, str],
    chain: Sequence[str] = CHAIN,
    payload: str = "payload",
    outputs: str = "attrs",
) -> DataFrame:
    """The input each stage received: the previous stage's outputs, overlaid by
    its own payload, overlaid by the transitions' renamed outputs (old key ->
    new key); the old key stays."""
    w = Window.partitionBy(*chain).orderBy(*chain_order())
    empty = F.create_map().cast("map<string,string>")
    staged = runs.withColumn("_prev", F.coalesce(F.lag(F.col(outputs)).over(w), empty)).withColumn(
        "_own", F.coalesce(json_object_map(F.col(payload)), empty)
    )
    prev, own = F.col("_prev"), F.col("_own")
    renamed = empty
    for old, new in transitions.items():
        one = F.when(F.map_contains_key(prev, old), F.create_map(F.lit(new), prev.getItem(old))).otherwise(empty)
        renamed = overlay(renamed, one)
    return staged.withColumn("stage_input", overlay(overlay(prev, own), renamed)).drop("_prev", "_own")


def stage_inputs_by_rules(
    runs: DataFrame,
    rules: Mapping[int, Sequence[tuple[str, str | None]]],
    chain: Sequence[str] = CHAIN,
    payload: str = "payload",
    outputs: str = "attrs",
) -> DataFrame:
    """The input each stage received when stages have rules of their own: for a
    `pipeline_stage`, a sequence of (old key, new key), or (old key, None) to drop
    the key.

    All renames read the previous stage's outputs as they came, so they never
    feed each other; of two for one new key, the later one whose old key is
    there wins. The run's own payload overlays the outputs, renames overlay both."""
    w = Window.partitionBy(*chain).orderBy(*chain_order())
    empty = F.create_map().cast("map<string,string>")
    staged = runs.withColumn("_prev", F.coalesce(F.lag(F.col(outputs)).over(w), empty)).withColumn("_own", F.coalesce(json_object_map(F.col(payload)), empty))
    prev, kept, renamed = F.col("_prev"), F.col("_prev"), empty
    for stage, changes in rules.items():
        here = F.col("pipeline_stage") == stage
        dropped = [old for old, new in changes if new is None]
        kept = F.when(here, F.map_filter(prev, lambda k, _: ~k.isin(dropped))).otherwise(kept)
        made = empty
        for old, new in changes:
            if new is not None:
                made = overlay(made, F.when(F.map_contains_key(prev, old), F.create_map(F.lit(new), prev[old])).otherwise(empty))
        renamed = F.when(here, made).otherwise(renamed)
    return staged.withColumn("stage_input", overlay(overlay(kept, F.col("_own")), renamed)).drop("_prev", "_own")
