"""Packing documents into fixed-size training sequences.

Best fit with conflicts: a bin takes a document only if it holds none of the
same source and none of the same group of copies, and of all bins that may
take it, the one it fills most tightly is chosen.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents that one task packs together.
BLOCK_DOCUMENTS = 8192


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each item and the room used before it there. Items should
    come with falling lengths. A null source or cluster conflicts with nothing.

    Bins are kept by the room they have left. Which of them hold a source or a
    cluster is a bitmap over the bins, so a conflict is checked for all bins of
    a size at once; the search goes on to roomier bins until one is compatible."""
    rooms: list[int] = []
    by_room: dict[int, int] = {}
    holding: dict[tuple[int, object], int] = {}
    left: list[int] = []
    chosen, used = [], []
    for length, source, cluster in zip(lengths, sources, clusters):
        keys = [(k, v) for k, v in enumerate((source, cluster)) if not pd.isna(v)]
        blocked = 0
        for key in keys:
            blocked |= holding.get(key, 0)
        for k in range(bisect_left(rooms, length), len(rooms)):
            free = by_room[rooms[k]] & ~blocked
            if free:
                bin_, room = (free & -free).bit_length() - 1, rooms[k]
                by_room[room] &= ~(1 << bin_)
                if not by_room[room]:
                    del by_room[room], rooms[k]
                break
        else:
            bin_, room = len(left), capacity
            left.append(capacity)
        chosen.append(bin_)
        used.append(capacity - room)
        left[bin_] = room = room - length
        if room not in by_room:
            insort(rooms, room)
            by_room[room] = 0
        by_room[room] |= 1 << bin_
        for key in keys:
            holding[key] = holding.get(key, 0) | 1 << bin_
    return chosen, used


def pack_documents(docs: DataFrame, capacity: int = 1024, length: Column | None = None, cluster: Column | None = None, source_column: str = "source") -> DataFrame:
    """Places every document in bins of `capacity` units and returns a row per
    piece: `doc_id`, `piece`, `first_unit` and `n_units` (the piece's range in
    the document), `bin_id`, and `bin_offset`, where it starts in the bin.

    `length` counts a document's units (white-space separated words unless
    given) and `cluster` names its group of copies (equal texts unless given).
    A longer document is cut into pieces that fill bins of their own and a
    rest, which is packed like any document; null and empty texts take no room
    but have a bin. Documents are dealt by a hash into blocks of about
    `BLOCK_DOCUMENTS`, each packed by one task; a frequent source or a large
    group of copies is thereby spread over all blocks."""
    length = F.regexp_count("text", F.lit(r"\S+")) if length is None else length
    cluster = F.when(F.col("text") != "", F.xxhash64("text")) if cluster is None else cluster
    blocks = max(1, -(-docs.count() // BLOCK_DOCUMENTS))
    items = docs.select("doc_id", F.col(source_column).alias("source"), cluster.alias("cluster"), F.coalesce(length, F.lit(0)).cast("long").alias("size"))
    last = F.greatest(F.lit(0).cast("long"), F.ceil(F.col("size") / capacity) - 1)
    cut = items.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).select(
        "doc_id",
        "piece",
        (F.col("piece") * capacity).alias("first_unit"),
        F.least(F.lit(capacity).cast("long"), F.col("size") - F.col("piece") * capacity).alias("n_units"),
        F.xxhash64("source").alias("source_key"),
        F.col("source").isNull().alias("no_source"),
        "cluster",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).alias("block"),
    )

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_units", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sources = rows.source_key.astype(object).where(~rows.no_source, None)
        bins, used = best_fit(rows.n_units.tolist(), list(sources), rows.cluster.tolist(), capacity)
        return rows.assign(bin_id=rows.block * (1 << 32) + pd.Series(bins, dtype="int64"), bin_offset=pd.Series(used, dtype="int64"))[out.names]

    out = cut.select("doc_id", "piece", "first_unit", "n_units", F.lit(0).cast("long").alias("bin_id"), F.lit(0).cast("long").alias("bin_offset")).schema
    return cut.groupBy("block").applyInPandas(pack, out)
