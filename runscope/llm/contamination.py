"""Benchmark passages inside documents, found by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words, and a document word
counts as hit if it lies in an occurrence of a window. Comparing every window
with every place in every document is avoided as in set-similarity joins: the
word shingles of the benchmark are ordered by how rare they are in the whole
corpus, and since a window occurs only where all of its shingles do, its
rarest one is a sufficient join prefix. Where that shingle appears in a document, its position in
the window fixes the only place where the window could begin; the document's
bounds must admit that place, and then all words of the window are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.llm.components import save
from runscope.llm.text import pieces, run_hashes, text_bytes, word_hashes

# Benchmark text that is indexed, and sent to every task, at a time.
SLICE_BYTES = 16 << 20
SHINGLE_WORDS = 3
_FILTER_BITS = 22


@dataclass
class Windows:
    """The windows of a benchmark slice: `words` of all items one after
    another, and each window's first word, word count and item."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray


@dataclass
class Prefixes:
    """Shingles of one size, sorted, each with a window and its offset there;
    `maybe` marks the low bits of the shingles' hashes."""

    size: int
    shingle: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray


def _marks(hashes: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << _FILTER_BITS, bool)
    out[hashes & np.uint64((1 << _FILTER_BITS) - 1)] = True
    return out


def _low(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64((1 << _FILTER_BITS) - 1)


def benchmark_windows(texts: list[str | None], window_words: int) -> Windows:
    """Windows of `window_words` words; a shorter item with words is one window."""
    words, first = word_hashes(*text_bytes(pa.array(texts, pa.large_string())))
    start, length, item = [], [], []
    for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
        n = min(window_words, b - a)
        if n:
            places = np.arange(a, b - n + 1)
            start.append(places)
            length.append(np.full(len(places), n))
            item.append(np.full(len(places), k))
    join = lambda x: np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64)
    return Windows(words, join(start), join(length), join(item))


def window_shingles(windows: Windows) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each shingle size in use: the shingle hashes, windows and offsets of
    all (window, offset) pairs. Windows too short for a shingle are one."""
    sizes = np.minimum(windows.length, SHINGLE_WORDS)
    for size in np.unique(sizes):
        hashes = run_hashes(windows.words, int(size))
        chosen = np.flatnonzero(sizes == size)
        per = windows.length[chosen] - size + 1
        window = np.repeat(chosen, per)
        offset = np.arange(len(window)) - np.repeat(np.cumsum(per) - per, per)
        yield int(size), hashes[windows.start[window] + offset], window, offset


def shingle_counts(docs: DataFrame, shingles: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of the given sorted distinct shingles occurs in `text`,
    over the whole corpus."""
    marks = {size: _marks(known) for size, known in shingles.items()}
    sent = docs.sparkSession.sparkContext.broadcast((shingles, marks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, marks = sent.value
        totals = {size: np.zeros(len(known), np.int64) for size, known in shingles.items()}
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in pieces(offsets):
                words, _ = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for size, known in shingles.items():
                    seen = run_hashes(words, size)
                    seen = seen[marks[size][_low(seen)]]
                    at = np.minimum(np.searchsorted(known, seen), len(known) - 1)
                    totals[size] += np.bincount(at[known[at] == seen], minlength=len(known))
        for size, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size, np.int32)), pa.array(at), pa.array(total[at])], ["size", "shingle", "n"])

    counted = docs.select("text").mapInArrow(run, "size int, shingle long, n long").groupBy("size", "shingle").agg(F.sum("n"))
    out = {size: np.zeros(len(known), np.int64) for size, known in shingles.items()}
    for size, shingle, n in counted.toLocalIterator():
        out[size][shingle] = n
    return out


def rarest_prefixes(docs: DataFrame, windows: Windows) -> list[Prefixes]:
    """Each window's rarest shingle, by its count in the whole corpus."""
    parts = list(window_shingles(windows))
    known = {size: np.unique(hashes) for size, hashes, _, _ in parts}
    counts = shingle_counts(docs, known) if parts else {}
    out = []
    for size, hashes, window, offset in parts:
        rarity = counts[size][np.searchsorted(known[size], hashes)]
        order = np.lexsort((offset, hashes, rarity, window))
        chosen = order[np.flatnonzero(np.diff(window[order], prepend=-1))]
        chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
        out.append(Prefixes(size, hashes[chosen], window[chosen], offset[chosen], _marks(hashes[chosen])))
    return out


def occurrences(words: np.ndarray, first: np.ndarray, windows: Windows, prefixes: list[Prefixes]) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in texts with these words: first word and window."""
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for p in prefixes:
        seen = run_hashes(words, p.size)
        at = np.flatnonzero(p.maybe[_low(seen)])
        low, high = np.searchsorted(p.shingle, seen[at]), np.searchsorted(p.shingle, seen[at], "right")
        per = high - low
        entry = np.repeat(low, per) + np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
        at, window = np.repeat(at, per), p.window[entry]
        start = at - p.offset[entry]
        text = np.searchsorted(first, at, "right") - 1
        fits = (start >= first[text]) & (start + windows.length[window] <= first[text + 1])
        start, window = start[fits], window[fits]
        for k in range(int(windows.length[window].max(initial=0))):
            inside = k < windows.length[window]
            same = ~inside
            same[inside] = words[start[inside] + k] == windows.words[windows.start[window[inside]] + k]
            start, window = start[same], window[same]
        places.append(start)
        found.append(window)
    return np.concatenate(places), np.concatenate(found)


def _slice_hits(docs: DataFrame, items: list[tuple[str, str | None]], window_words: int) -> DataFrame:
    """Per document: `id`, `n_words`, `hits` (disjoint runs of hit words as
    [begin, end]) and `items` (ids of the items with occurrences)."""
    windows = benchmark_windows([text for _, text in items], window_words)
    names = np.array([name for name, _ in items], object)
    sent = docs.sparkSession.sparkContext.broadcast((windows, rarest_prefixes(docs, windows), names))
    schema = docs.select("id", F.lit(0).cast("long").alias("n_words"), F.expr("cast(null as array<struct<begin:bigint,end:bigint>>)").alias("hits"), F.expr("cast(null as array<string>)").alias("items")).schema
    run_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, prefixes, names = sent.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            counts, hits, items = [np.zeros(0, np.int64)], [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for a, b in pieces(offsets):
                words, first = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                counts.append(np.diff(first))
                start, window = occurrences(words, first, windows, prefixes)
                if not len(start):
                    continue
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + windows.length[window], -1)
                covered = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
                # A run must not go on from one text into the next.
                begins = np.flatnonzero(covered[1:-1] & (~covered[:-2] | np.isin(np.arange(len(words)), first)))
                ends = np.flatnonzero(covered[1:-1] & (~covered[2:] | np.isin(np.arange(1, len(words) + 1), first))) + 1
                for text, begin, end in zip(np.searchsorted(first, begins, "right") - 1, begins, ends):
                    hits[a + text].append({"begin": begin - first[text], "end": end - first[text]})
                text = np.searchsorted(first, start, "right") - 1
                for t, item in np.unique(np.stack([text, windows.item[window]], 1), axis=0):
                    items[a + t].append(names[item])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts)), pa.array(hits, run_type), pa.array(items, pa.list_(pa.string()))], ["id", "n_words", "hits", "items"])

    return docs.mapInArrow(run, schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, id_column: str = "doc_id", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Per document: its id, `n_words`, `n_hit` (words inside occurrences of
    benchmark windows), `items` (ids of the items that occur, as text, sorted),
    and `contaminated`: at least one word in twenty is hit.

    `benchmark` has `item_id` and `text`. It is joined in slices of bounded
    size, so it may be of any size; only slices are sent to tasks. Null and
    empty texts have no words: such documents are clean and such items occur
    nowhere. Items that repeat count once. Rows with a null or repeated id each
    have their own result. Other columns play no part."""
    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    slices = max(1, -(-size // slice_bytes))
    part = F.pmod(F.xxhash64("name", "text"), F.lit(slices))
    if slices > 1:
        # Saved, so that a row has the same key in all slices.
        rows = save(rows.select(F.struct("id", F.monotonically_increasing_id().alias("key")).alias("id"), "text"))
    found = [_slice_hits(rows, sorted(map(tuple, items.where(part == k).collect())), window_words) for k in range(slices)]
    hits = found[0]
    if slices > 1:
        for more in found[1:]:
            hits = hits.unionByName(more)
        merged = hits.groupBy("id.key").agg(F.first("id.id").alias("id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
        hits = merged.withColumn("hits", F.array_sort("hits"))
    n_hit = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["begin"], s["upto"]))).alias("n"), F.greatest(s["upto"], x["end"]).alias("upto")),
    )["n"]
    return hits.select(
        F.col("id").alias(id_column),
        "n_words",
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def items_digest(items: str = "items") -> F.Column:
    """SHA-256 of the comma-joined item ids, as lower-case hex."""
    return F.sha2(F.array_join(items, ","), 256)
