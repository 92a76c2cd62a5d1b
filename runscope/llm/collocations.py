"""Phrases whose words occur together more often than by chance.

Phrases are counted by dynamic itemset counting. The texts are dealt into
shards, which are read in turn, over and over. All single words are counted
from the start. A longer phrase joins in as soon as both phrases it consists of
(all but its last word, all but its first) have reached the threshold in what
was read so far, and is counted through one full cycle of shards from there, so
its count is that of all texts. Lengths thus overlap in one scan, and most long
phrases are complete before the next length would have begun on its own.

What has reached the threshold is held as a table of fixed size: the scan in
which a phrase joined, by a hash of the phrase. While scanning, phrases are
counted by their hashes, since most of them turn out to be rare. A last pass
counts the texts of those that may be frequent. Phrases that share a hash or a
place can make a phrase join early or needlessly, but never change a count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.llm.components import save
from runscope.llm.text import pieces, text_bytes
from runscope.session import scratch_folder, scratch_scope

SHARDS = 2
# Places for phrases that have reached the threshold; one byte each in every task.
PLACES = 1 << 24
# Bytes of text that a task counts before it passes counts on.
CHUNK_BYTES = 2 << 20

_PLAIN, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

# Marks places that have not reached the threshold.
NEVER = 255
# Spark's bitmaps hold so many places each.
_BUCKET = 8 * 4096


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts (A-Z in lower case), the number of the piece each
    lies in, and the number of its text. Pieces end at punctuation and line ends."""
    data, offsets = text_bytes(texts)
    kind = _KIND[data]
    inside = kind == _PLAIN
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.concatenate([[0], np.cumsum(stops - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_LOWER[data[inside]])])
    text = np.searchsorted(offsets, starts, "right") - 1
    return words, np.cumsum(kind == _BREAK)[starts] + text, text


def hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word of a large string array without empty words."""
    bounds = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    data = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].astype(np.uint64)
    starts = bounds[:-1] - bounds[0]
    within = (np.arange(len(data)) - np.repeat(starts, np.diff(bounds))).astype(np.uint64)
    data = (data + np.uint64(1)) * (np.uint64(0x9E3779B97F4A7C15) ^ (within * np.uint64(0xD6E8FEB86659FD93)))
    return np.add.reduceat(data ^ (data >> np.uint64(29)), starts)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two, which depends on their order."""
    h = (a ^ (a >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + b
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Phrases:
    """The distinct phrases of one length in some texts: number of their
    language, numbers of their words, hashes, the scans they joined in, counts."""

    langs: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    begun: np.ndarray
    n: np.ndarray


def phrases_by_length(words: pa.DictionaryArray, piece: np.ndarray, lang: np.ndarray, seeds: np.ndarray, joined: np.ndarray, scan: int, longest: int) -> Iterator[Phrases]:
    """The phrases of one word, two words and so on that have joined by this
    scan. `lang` is that of each word and `seeds` a hash of each language;
    `joined` has the scan after which each place reached the threshold, or `NEVER`."""
    kinds = len(words.dictionary)
    # `number` has the phrase that starts at each `position`.
    found, number, n = np.unique(lang * kinds + words.indices.to_numpy(), return_inverse=True, return_counts=True)
    position, here = np.arange(len(number)), found // kinds
    one = Phrases(here, (found % kinds)[:, None], mixed(seeds[here], hashes(words.dictionary)[found % kinds]), np.zeros(len(found), np.int64), n)
    for length in range(1, longest + 1):
        yield one
        if length == longest:
            return
        # The next length: two phrases of which one starts a word after the other, in one piece.
        ready = joined[one.hashes & np.uint64(len(joined) - 1)].astype(np.int64) + 1
        first = np.flatnonzero((np.diff(position) == 1) & (piece[position[1:] + length - 1] == piece[position[:-1]]))
        first = first[np.maximum(ready[number[first]], ready[number[first + 1]]) <= scan]
        if not len(first):
            return
        pairs, inverse, n = np.unique(number[first] * len(ready) + number[first + 1], return_inverse=True, return_counts=True)
        a, b = pairs // len(ready), pairs % len(ready)
        # A place shared with another phrase may be ready before this one is counted.
        begun = np.maximum(np.maximum(ready[a], ready[b]), np.maximum(one.begun[a], one.begun[b]))
        one = Phrases(one.langs[a], np.hstack([one.words[a], one.words[b, -1:]]), mixed(one.hashes[a], one.hashes[b]), begun, n)
        position, number = position[first], inverse


def scan_texts(texts: DataFrame, tables: list[np.ndarray], scan: int, shards: int, longest: int) -> tuple[DataFrame, Broadcast[list[bytes]]]:
    """Counts phrases in `texts` (`lang`, `text`), and what was sent to tasks for it.

    With one table, that of joined phrases, these are the phrases due in this
    scan, as `key` (a hash), `state` (length and first scan) and `n`. A second
    table marks places; then the result is `lang`, `phrase`, `words` and `n` of
    all phrases with a marked place, and all words as the phrase of no words."""
    sent = texts.sparkSession.sparkContext.broadcast([zlib.compress(table, 1) for table in tables])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, held, size = [np.frombuffer(zlib.decompress(table), np.uint8) for table in sent.value], [], 0
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets, CHUNK_BYTES):
                held.append(batch.slice(a, b - a))
                size += int(offsets[b] - offsets[a])
                if size >= CHUNK_BYTES:
                    yield from count(held, *tables)
                    held, size = [], 0
        if held:
            yield from count(held, *tables)

    def count(held: list[pa.RecordBatch], joined: np.ndarray, marked: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        langs, texts = (pa.concat_arrays([batch.column(c) for batch in held]) for c in (0, 1))
        words, piece, text = words_of(texts)
        if not len(words):
            return
        words, langs = words.dictionary_encode(), langs.dictionary_encode()
        lang = langs.indices.to_numpy()[text].astype(np.int64)
        if marked is not None:
            n = np.bincount(lang, minlength=len(langs.dictionary))
            yield pa.RecordBatch.from_arrays([langs.dictionary, pa.array([""] * len(n)), pa.array(np.zeros(len(n), np.int32)), pa.array(n)], ["lang", "phrase", "words", "n"])
        seeds = np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64)
        for length, found in enumerate(phrases_by_length(words, piece, lang, seeds, joined, scan, longest), 1):
            if marked is None:
                due = np.flatnonzero(scan < found.begun + shards)
                state = (length << 8 | found.begun[due]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(found.hashes[due].view(np.int64)), pa.array(state), pa.array(found.n[due])], ["key", "state", "n"])
                continue
            due = np.flatnonzero(marked[found.hashes & np.uint64(len(marked) - 1)])
            parts = [words.dictionary.take(pa.array(part)) for part in found.words[due].T]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(found.langs[due])), phrase, pa.array(np.full(len(due), length, np.int32)), pa.array(found.n[due])], ["lang", "phrase", "words", "n"])

    return texts.select("lang", "text").mapInArrow(run, "key long, state int, n long" if len(tables) == 1 else "lang string, phrase string, words int, n long"), sent


def marked_places(keys: DataFrame, places: int) -> np.ndarray:
    """Which places the `key`s of a table take. At most one bit for each place
    comes back, in bitmaps that count from one."""
    bit = F.col("key").bitwiseAND(places - 1) + 1
    bits = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    marked = np.zeros(max(places, _BUCKET), np.uint8)
    for row in bits:
        marked[(row.bucket - 1) * _BUCKET : row.bucket * _BUCKET] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return marked[:places]


def phrase_counts(docs: DataFrame, threshold: int = 30, longest: int = 4, shards: int = SHARDS, places: int = PLACES) -> DataFrame:
    """How often each phrase of up to `longest` words occurs in all texts of a
    language, if at least `threshold` times: `lang`, `phrase`, `words` and `n`.
    The phrase of no words has the number of all words.

    Texts are `text`, their language `lang` (null: `und`); other columns play no
    part. Null and empty texts have no words; repeated rows count as often as
    they occur. `places`, a power of two, should exceed the number of frequent
    phrases; with fewer, more rare ones are counted."""
    spark = docs.sparkSession
    with scratch_scope(spark):
        path = scratch_folder(spark, "phrase-shards")
        shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard")
        docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"), shard).write.partitionBy("shard").parquet(path)
        texts = spark.read.schema("lang string, text string, shard int").parquet(path)

        joined, counts = np.full(places, NEVER, np.uint8), None
        scan, last_joined = 0, -1
        while scan <= last_joined + shards:
            added, sent = scan_texts(texts.where(F.col("shard") == scan % shards), [joined], scan, shards, longest)
            both = added if counts is None else counts.unionByName(added)
            # A phrase that stays below the threshold through its cycle is of no more use.
            active = (F.col("n") >= threshold) | (F.col("state").bitwiseAND(255) + shards > scan + 1)
            kept = scratch_folder(spark, "phrase-counts")
            both.groupBy("key").agg(F.max("state").alias("state"), F.sum("n").alias("n")).where(active).write.parquet(kept)
            sent.destroy()
            counts = spark.read.schema("key long, state int, n long").parquet(kept)
            new = (marked_places(counts.where((F.col("n") >= threshold) & (F.col("state") < longest << 8)), places) > 0) & (joined == NEVER)
            if new.any():
                joined, last_joined = np.where(new, np.uint8(scan), joined), scan
            scan += 1

        named, sent = scan_texts(texts, [joined, marked_places(counts.where(F.col("n") >= threshold), places)], NEVER - 1, shards, longest)
        result = save(named.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= threshold) | ((F.col("words") == 0) & (F.col("n") > 0))))
        sent.destroy()
    return result


def collocations(docs: DataFrame, threshold: int = 30, longest: int = 4, inside: int = 80, most: int = 2000, scale: int = 2_000_000) -> DataFrame:
    """The `most` best phrases of two to `longest` words of each language:
    `lang`, `rank` from 1, `phrase` (space-joined), `a` (its count), `l` and `r`
    (the counts of its parts), `n` (all words of the language) and `score`.

    A phrase cut in two scores `scale` * a / (l + r), rounded down; its lowest cut
    counts, the first of equal ones. A phrase is left out if a longer one that
    contains it occurs at least `inside` per cent as often. Ties go to the more
    frequent phrase, then to the first in byte order."""
    counts = phrase_counts(docs, threshold, longest)
    phrases = counts.where("words >= 2")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    left = F.expr("substring_index(phrase, ' ', cut)")
    cuts = cuts.withColumn("left", left).withColumn("right", F.expr("substring(phrase, char_length(left) + 2)"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr(f"cast(a as decimal(20, 0)) * {scale} div (l + r)")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "a")).alias("cut")).select("lang", "phrase", "cut.*")

    within = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")
    longer = phrases.where("words >= 3").select("lang", F.explode(within).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    # One row for each language.
    total = counts.where("words = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
