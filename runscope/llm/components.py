"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.session import checkpoint_root


def save(frame: DataFrame) -> DataFrame:
    """`frame`, computed once and kept in the shared checkpoint folder, so a
    lost executor never brings its whole lineage back."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def with_row_keys(docs: DataFrame) -> DataFrame:
    """`docs`, saved with a key `row` of its own for every row, also where ids
    repeat or are null. Keys follow `doc_id`, null ids last; the field `key` is
    a number that is unique by itself."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("key"))
    return save(docs.withColumn("row", key))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Labels every node that `links` (columns `a`, `b`) mention with the
    smallest node it can reach: columns `node`, `component`.

    Each pass hangs the larger neighbours of every node on its smallest one,
    then does the same with the smaller neighbours. The number of links never
    grows and the passes needed follow the logarithm of the graph's size, not
    its diameter. All groups are reduced by `min` before they are shuffled, and
    the joins can be split, so a node with very many links is no bottleneck.
    Links that are null or lead from a node to itself add nothing."""
    ends = [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]
    stars = save(links.where(F.col(a) != F.col(b)).select(ends).distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        stars = save(small.where("u != v").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
