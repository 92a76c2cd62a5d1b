"""Token ids in files that give any token without decoding its neighbours.

Ids are written as directly addressable codes. Level 0 holds the low byte of
every id, level 1 the next byte of those ids that have one, and so on. A bitmap
on each level marks the ids that continue, and a directory holds the number of
marks before each group of 64 bits; the rank of an id's mark is its place on
the next level.

A token folder is a Parquet table with a row per segment of consecutive whole
documents, in ascending order of their ids:
  part, start_in_part  the task that wrote it, and the tokens before it there
  n_tokens             tokens in the segment
  doc_ids, doc_starts  its documents, and where each starts in the segment
  codes                the ids: uint32 number of levels, then for each level
                       uint32 n, n bytes, ceil(n / 64) uint64 of marks and as
                       many uint32 of counts (little-endian)
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runscope.llm.token_ids import encoder

SEGMENT_TOKENS = 1 << 18
_TEXTS_AT_ONCE = 256


@dataclass
class Codes:
    """The levels of a code: bytes, marks and counts of marks."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            marks = np.packbits(np.pad(more, (0, -len(more) % 64)), bitorder="little").view("<u8")
            counts = np.bitwise_count(marks).astype(np.int64)
            levels.append((rest.astype(np.uint8), marks, (np.cumsum(counts) - counts).astype("<u4")))
            rest = rest[more] >> 8
        return cls(levels)

    def to_bytes(self) -> bytes:
        parts = [np.array([len(self.levels)], "<u4").tobytes()]
        for low, marks, counts in self.levels:
            parts += [np.array([len(low)], "<u4").tobytes(), low.tobytes(), marks.tobytes(), counts.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> Codes:
        at, levels = 4, []
        for _ in range(int(np.frombuffer(data, "<u4", 1)[0])):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            words, at = -(-n // 64), at + 4
            levels.append((np.frombuffer(data, np.uint8, n, at), np.frombuffer(data, "<u8", words, at + n), np.frombuffer(data, "<u4", words, at + n + 8 * words)))
            at += n + 12 * words
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, k: int) -> int:
        """One id, by one step on each of its levels."""
        value = 0
        for level, (low, marks, counts) in enumerate(self.levels):
            value |= int(low[k]) << (8 * level)
            word, bit = int(marks[k // 64]), k % 64
            if not word >> bit & 1:
                break
            k = int(counts[k // 64]) + (word & ((1 << bit) - 1)).bit_count()
        return value

    def ids(self) -> np.ndarray:
        """All ids."""
        above = np.zeros(0, np.uint32)
        for low, marks, _ in reversed(self.levels):
            out = low.astype(np.uint32)
            out[np.unpackbits(marks.view(np.uint8), bitorder="little")[: len(low)].astype(bool)] |= above << 8
            above = out
        return above


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encodes every whole text of `docs` (null: empty) with the tokenizer file,
    appends `end_id` to each, and writes the token folder `path`.

    Documents with a null id come first. Rows that repeat are written as often
    as they occur; columns other than `doc_id` and `text` play no part."""
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        end, before, size = np.array([end_id], np.uint32), 0, 0
        names: list[int | None] = []
        held: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            nonlocal before, size
            ids = np.concatenate(held)
            starts = np.cumsum([0, *map(len, held)])[:-1:2]
            row = {"part": part, "start_in_part": before, "n_tokens": len(ids), "doc_ids": list(names), "doc_starts": starts.tolist(), "codes": Codes.of(ids).to_bytes()}
            before, size = before + len(ids), 0
            names.clear()
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=layout)

        for batch in batches:
            for k in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                some = batch.slice(k, _TEXTS_AT_ONCE)
                for name, ids in zip(some.column(0).to_pylist(), encode([t or "" for t in some.column(1).to_pylist()])):
                    names.append(name)
                    held += [ids, end]
                    size += len(ids) + 1
                    if size >= segment_tokens:
                        yield segment()
        if held:
            yield segment()

    layout = pa.schema([("part", pa.int64()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("codes", pa.binary())])
    ordered.mapInArrow(run, "part long, start_in_part long, n_tokens long, doc_ids array<long>, doc_starts array<long>, codes binary").write.option("compression", "zstd").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token folder, with `start`: the tokens before each."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each writing task.
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return segments.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token folder: `doc_id`, `start` (tokens of all documents
    before it), `n_tokens` and `ids_crc32`, a checksum of its decoded ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes.from_bytes(row["codes"]).ids().astype("<u4")
                starts = np.array(row["doc_starts"], np.int64)
                ends = np.append(starts[1:], len(ids))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts), pa.array(ends - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    segments = read_segments(spark, path).select("doc_ids", "doc_starts", "codes", "start")
    return segments.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
