"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets by their length. For a query and a bucket,
the score to beat over both lengths is the least cosine that a hit in the
bucket can have. A threshold above one rules the bucket out. A high one rules
out all vectors whose largest query coordinates lie outside the range that the
cosine allows; with a low one, only shorter vectors are ruled out. Products are
computed for what is left, in integers, so results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.llm.components import save

BUCKET, BLOCK = 4096, 1024
# From this cosine on, coordinates rule out more than lengths.
COORDINATE_COSINE = 0.4
COORDINATES = 3

_PACKED = "size long, longest double, ids binary, vectors binary, least binary"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """`id`, `v` (each component times `scale`, rounded down) and `length`.
    Rows without an id and vectors that are null or hold null or non-finite
    components are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    return rows.select(F.col("vec_id").alias("id"), v).withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))))


def packed(rows: DataFrame, most: int) -> DataFrame:
    """The rows as matrices of at most `most` vectors of one size and similar
    length, longest first."""
    ordered = rows.select("id", "v", "length", F.size("v").cast("long").alias("size")).repartitionByRange("size", F.desc("length"), "id")
    # Neighbouring ranges go together, so matrices are full whatever the number of shuffle partitions.
    ordered = ordered.coalesce(max(1, -(-rows.count() // most))).sortWithinPartitions("size", F.desc("length"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ids, vectors = np.array([x[0] for x in held], np.int64), np.array([x[1] for x in held], np.int64)
            row = {"size": held[0][3], "longest": held[0][2], "ids": ids.tobytes(), "vectors": vectors.tobytes(), "least": np.full(len(ids), -np.inf).tobytes()}
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("size", pa.int64()), ("longest", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("least", pa.binary())]))

        for batch in batches:
            for item in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if held and (len(held) == most or held[0][3] != item[3]):
                    yield flush()
                held.append(item)
        if held:
            yield flush()

    return ordered.mapInArrow(run, _PACKED)


def best_in_bucket(query: np.ndarray, own: int, least: float, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the `k` best vectors of a bucket that score
    `least` or more, ties to the smaller id. `lengths` must fall."""
    norm = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
    left = np.arange(len(ids))
    if least > 0:
        cosine = least / (norm * lengths[0]) * (1 - 1e-12) if norm * lengths[0] else 2.0
        if cosine > 1:
            return left[:0], left[:0]
        if cosine >= COORDINATE_COSINE:
            # A hit is at most acos(cosine) from the query, so its angle to a
            # coordinate's axis is at most that far from the query's angle to it.
            reach = np.arccos(min(1.0, cosine))
            for c in np.argsort(-np.abs(query))[:COORDINATES]:
                angle = np.arccos(np.clip(query[c] / norm, -1, 1))
                low, high = np.cos(min(np.pi, angle + reach)) - 1e-9, np.cos(max(0.0, angle - reach)) + 1e-9
                at = vectors[left, c]
                left = left[(at >= low * lengths[left]) & (at <= high * lengths[left])]
        else:
            left = left[: np.searchsorted(-lengths, -least / norm * (1 - 1e-12), "right")]
    left = left[ids[left] != own]
    scores = vectors[left] @ query
    left, scores = left[scores >= least], scores[scores >= least]
    best = np.lexsort((ids[left], -scores))[:k]
    return left[best], scores[best]


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row that `is_query` (a condition on `id`) selects, the `k` other
    rows with the largest inner products: `query_id`, `rank` from 1, `vec_id`
    and `score`. Ties go to the smaller id; fewer candidates give fewer rows.

    `vectors` has `vec_id` and `embedding`; see `whole_vectors` for the rows
    that take part. Only vectors of one size are compared. Queries meet
    candidates as blocks and buckets, never row by row, and only where their
    lengths allow a hit."""
    rows = save(whole_vectors(vectors, scale))
    buckets, queries = save(packed(rows, BUCKET)), packed(rows.where(is_query), BLOCK)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[tuple[int, int, int, int]]]]:
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                if row["size"] == row["q_size"]:
                    all_, asked = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1), np.frombuffer(row["q_vectors"], np.int64).reshape(len(own), -1)
                    lengths = np.sqrt((all_.astype(np.float64) ** 2).sum(1))
                    # Products of doubles are exact, and much faster, while they fit 53 bits.
                    if np.abs(all_).max(initial=0) * float(np.abs(asked).max(initial=0)) * max(1, row["size"]) < 2**53:
                        all_, asked = all_.astype(np.float64), asked.astype(np.float64)
                    for n, (query, least) in enumerate(zip(asked, np.frombuffer(row["q_least"]))):
                        at, scores = best_in_bucket(query, own[n], least, ids, all_, lengths, k)
                        found += zip([n] * len(at), [int(own[n])] * len(at), ids[at].tolist(), scores.astype(np.int64).tolist())
                yield row, found

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found in search(batches):
            least, seen = np.full(len(row["q_ids"]) // 8, -np.inf), Counter()
            for n, _, _, score in found:
                seen[n] += 1
                if seen[n] == k:
                    least[n] = score
            out = {"size": row["q_size"], "longest": row["q_longest"], "ids": row["q_ids"], "vectors": row["q_vectors"], "least": least.tobytes(), "lowest": float(least.min())}
            yield pa.RecordBatch.from_pylist([out])

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in search(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in found], pa.int64()) for c in (1, 2, 3)], ["query_id", "vec_id", "score"])

    named = lambda blocks: blocks.select(*(F.col(c).alias(f"q_{c}") for c in blocks.columns))
    # The bucket of the longest vectors gives each query a score to beat.
    start = save(named(queries).join(buckets.orderBy(F.desc("longest"), "ids").limit(1)).mapInArrow(first, _PACKED + ", lowest double"))
    may_hit = (F.col("q_lowest") <= 0) | (F.col("q_longest") * F.col("longest") * (1 + 1e-9) >= F.col("q_lowest"))
    hits = buckets.join(named(start), may_hit).mapInArrow(rest, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
