"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where more than half of its word
shingles' 64-bit hashes have it set, so texts that share most shingles have
fingerprints that differ in few bits. Fingerprints within a radius are linked,
and the documents that links connect form one group.

Fingerprints are never compared all with all. Cut into eight bytes, two of
them that differ in at most two bits agree on at least six bytes. So every
distinct fingerprint joins one shard for each choice of six bytes, and a shard,
with sixteen bits free, can never hold more than 65,536 fingerprints, however
many documents there are. Each shard is indexed as a BK-tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.llm.components import connected_components, save
from runscope.llm.text import text_bytes

BITS, BLOCK = 64, 8
_COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: ASCII letters lower-cased, words split at
    ASCII white space, repeated shingles counted each time. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), _COUNTED_AT_ONCE):
        part = hashes[k : k + _COUNTED_AT_ONCE].astype("<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id (any type) and the `fingerprint` (long) of every row of `docs`."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found = [fingerprint(data[a:b].tobytes(), shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema)


class BkTree:
    """Non-negative integers under Hamming distance: a node's children are keyed by their
    distance to it, so a search follows only edges within the radius."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the stored values at most `radius` bits from `value`."""
        todo = [0] if self.values else []
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                yield node
            below = self.children[node]
            if below:
                todo += [below[d] for d in range(distance - radius, distance + radius + 1) if d in below]

    def add(self, value: int) -> int:
        node = 0
        if self.values:
            while True:
                distance = (self.values[node] ^ value).bit_count()
                if distance not in self.children[node]:
                    self.children[node][distance] = len(self.values)
                    break
                node = self.children[node][distance]
        self.values.append(value)
        self.children.append({})
        return len(self.values) - 1


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect just the values a chain of steps within `radius`
    connects: at most one for each value, not one for each pair."""
    tree, parent = BkTree(), []

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for value in values:
        near = {root(k) for k in tree.within(value, radius)}
        own = tree.add(value)
        parent.append(own)
        for k in near:
            parent[k] = own
    for k, value in enumerate(values):
        if root(k) != k:
            yield value, tree.values[root(k)]


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links `a`, `b` between the distinct values of the long column
    `fingerprint` that connect all values within `radius` bits of each other."""
    blocks = BITS // BLOCK
    if not 0 <= radius <= blocks - 2:
        raise ValueError(f"radius must be from 0 to {blocks - 2}")
    masks = []
    for free in combinations(range(blocks), radius):
        mask = (1 << BITS) - 1
        for k in free:
            mask &= ~(((1 << BLOCK) - 1) << (k * BLOCK))
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    shards = F.posexplode(F.array([F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("part", "kept")
    members = (
        distinct.select("fingerprint", shards).groupBy("part", "kept").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = (np.sort(row.values.to_numpy()).view(np.uint64).tolist() for row in batch.column(0))
            found = np.array([link for shard in shards for link in shard_links(shard, radius)], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in (0, 1)], ["a", "b"])

    return members.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id of the group that links of at most `radius`
    differing bits connect it to, itself included.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows with a null id are returned and linked too; they never name a group,
    unless all of its ids are null. Other columns play no part."""
    marked = save(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = save(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = joined.join(named, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
