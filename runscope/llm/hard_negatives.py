"""Hard negatives for contrastive training: vectors of another label that score
nearly as high with an anchor as one of its positives.

Anchors meet all vectors in blocks, as matrix products. Of each block only the
rows that can still be among an anchor's best are kept: first its positives,
then, for the score window that each positive opens, its negatives. Both are
shuffled by anchor and sorted by falling score, and one pass over the sorted
rows gives the result without ever holding an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.llm.components import save
from runscope.llm.top_products import whole_vectors

BUCKET, BLOCK = 4096, 512

_BLOCK = "ids binary, labels binary, vectors binary, size long, windows binary"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def blocks(rows: DataFrame, most: int, windows: int = 0) -> DataFrame:
    """`id`, `label`, `v` and, if asked for, `bounds` (the lowest and highest
    score of up to `windows` windows) as matrices of at most `most` vectors of
    one size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, most):
                some = batch.slice(k, most)
                ids, labels = (some.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (0, 1))
                vectors = some.column(2)
                sizes, values, starts = vectors.value_lengths().to_numpy(), vectors.values.to_numpy(), vectors.offsets.to_numpy()
                for size in np.unique(sizes):
                    at = np.flatnonzero(sizes == size)
                    matrix = values[starts[at][:, None] + np.arange(size)].astype(np.int64)
                    bounds = [some.column(3)[int(i)].as_py() for i in at] if windows else []
                    # Where there are fewer windows, empty ones fill the row.
                    filled = np.array([b + [1, 0] * (windows - len(b) // 2) for b in bounds], np.int64)
                    out = {"ids": ids[at].tobytes(), "labels": labels[at].tobytes(), "vectors": matrix.tobytes(), "size": int(size), "windows": filled.tobytes()}
                    yield pa.RecordBatch.from_pylist([out], schema=pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("size", pa.int64()), ("windows", pa.binary())]))

    return rows.select("id", "label", "v", *(["bounds"] if windows else [])).mapInArrow(run, _BLOCK)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices, exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class Best:
    """The `k` highest-scoring ids (ties to the smaller) met so far for each of `n` groups."""

    def __init__(self, n: int, k: int) -> None:
        self.k, self.least = k, np.full(n, np.iinfo(np.int64).min)
        self.group = self.score = self.id = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Takes a score for each group and id where `allowed`."""
        allowed = allowed & (scores >= self.least[:, None])
        if scores.shape[1] > self.k and np.count_nonzero(allowed) > 4 * self.k * len(scores):
            ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
            allowed &= scores >= np.partition(ranked, -self.k, axis=1)[:, -self.k, None]
        group, at = np.nonzero(allowed)
        if not len(group):
            return
        group, score, id = (np.concatenate(x) for x in ((self.group, group), (self.score, scores[group, at]), (self.id, ids[at])))
        order = np.lexsort((id, -score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.k
        self.group, self.score, self.id = group[kept], score[order][kept], id[order][kept]
        last = place == self.k - 1
        self.least[group[last]] = score[order][last]


def best_of_blocks(anchors: DataFrame, buckets: DataFrame, k: int, windows: int, allowed: Callable[..., np.ndarray]) -> DataFrame:
    """Each anchor's `k` best vectors (for each window, if there are any) among
    those each task sees: `anchor`, `score`, `id`. `allowed(scores, same, lowest,
    highest)` tells which scores count, given whether labels are the same and,
    if there are windows, where they end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[Best]] = {}
        for batch in batches:
            for n in range(batch.num_rows):
                row = {c: batch.column(c)[n].as_py() for c in batch.schema.names}
                if row["size"] != row["a_size"]:
                    continue
                own, ids, mine, labels = (np.frombuffer(row[c], np.int64) for c in ("a_ids", "ids", "a_labels", "labels"))
                scores = products(*(np.frombuffer(row[c], np.int64).reshape(len(i), -1) if row["size"] else np.zeros((len(i), 0), np.int64) for c, i in (("a_vectors", own), ("vectors", ids))))
                same, other = mine[:, None] == labels, own[:, None] != ids
                bests = held.setdefault(row["a_ids"], [Best(len(own), k) for _ in range(max(1, windows))])
                opened = np.frombuffer(row["a_windows"], np.int64).reshape(len(own), -1)
                for w, best in enumerate(bests):
                    best.add(scores, other & allowed(scores, same, *opened[:, 2 * w : 2 * w + 2].T[..., None]), ids)
        for name, bests in held.items():
            own = np.frombuffer(name, np.int64)
            for best in bests:
                yield pa.RecordBatch.from_arrays([pa.array(own[best.group]), pa.array(best.score), pa.array(best.id)], ["anchor", "score", "id"])

    named = anchors.select(*(F.col(c).alias(f"a_{c}") for c in anchors.columns))
    return named.crossJoin(buckets).mapInArrow(run, "anchor long, score long, id long")


def negatives_in_order(rows: Iterator[tuple[tuple[int, int, int, int], None]], k: int, low: int, high: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """One pass over keys (anchor, minus score, 0 for a positive or 1, id) in
    ascending order. A positive opens a window; the next `k` negatives in it are
    its result, and it closes when they are found or scores have left it."""
    anchor, windows = None, []
    for (owner, fallen, negative, id), _ in rows:
        if owner != anchor:
            anchor, windows = owner, []
        score = -fallen
        if not negative:
            windows.append([id, score, 0])
            continue
        windows = [w for w in windows if w[2] < k and 100 * score >= low * w[1]]
        for window in windows:
            if 100 * score <= high * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], id, window[1], score


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """For each row that `is_anchor` (a condition on `vec_id`) selects and each
    of its `positives` best rows of the same label, the `negatives` best rows of
    another label whose score is `low` to `high` per cent (at most 100) of the
    positive's: `anchor_id`, `positive_id`, `rank` from 1, `negative_id`,
    `positive_score`, `negative_score`.

    `vectors` has unique `vec_id`, `embedding` and an integer `label`. A score is
    the inner product of the components times `scale`, rounded down; ties go to
    the smaller id. Rows with a null id, label or vector or with a null or
    non-finite component take no part, and only vectors of one size are
    compared. An anchor without positives or without negatives near them has no
    rows; a negative positive score has an empty window."""
    if high > 100:
        raise ValueError("windows end at their positive's score")
    named = vectors.where("vec_id is not null and label is not null")
    whole = whole_vectors(named.select(F.struct(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label")).alias("vec_id"), "embedding"), scale)
    rows = save(whole.select("id.vec_id", F.col("id.vec_id").alias("id"), "id.label", "v"))
    buckets, anchors = save(blocks(rows, BUCKET)), rows.where(is_anchor)

    same = best_of_blocks(blocks(anchors, BLOCK), buckets, positives, 0, lambda scores, same: same)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = save(same.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"))

    score = F.col("score").cast("decimal(38,0)")
    bounds = F.array(F.ceil(score * low / 100).cast("long"), F.floor(score * high / 100).cast("long"))
    windows = chosen.groupBy("anchor").agg(F.flatten(F.collect_list(bounds)).alias("bounds"))
    open_anchors = anchors.join(windows, F.col("id") == F.col("anchor"))
    inside = lambda scores, same, lowest, highest: ~same & (scores >= lowest) & (scores <= highest)
    near = best_of_blocks(blocks(open_anchors, BLOCK, positives), buckets, negatives, positives, inside).distinct()

    keys = chosen.withColumn("negative", F.lit(0)).unionByName(near.withColumn("negative", F.lit(1)))
    packed = keys.select("anchor", -F.col("score"), "negative", "id").rdd.map(lambda r: (tuple(r), None))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = packed.repartitionAndSortWithinPartitions(parts, lambda key: portable_hash(key[0]))
    return ordered.mapPartitions(lambda part: negatives_in_order(part, negatives, low, high)).toDF(_RESULT)
