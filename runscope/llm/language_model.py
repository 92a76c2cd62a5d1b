"""How likely texts are, under two models learned from the training documents.

The base model counts words over the whole corpus. The other is a causal
attention model (see `attention`) that reads subword ids in context. It is
trained on all training texts: in each of a few rounds, tasks train copies of it
on their own texts, and the copies are averaged. It scores every text as a whole.

A document has words that few others have, so its words must meet the corpus'
counts. Words that a small sample already repeats make up most of all text.
They are added up before the shuffle, one number per task, and sent back as a
table of bounded size. Only occurrences of other words are shuffled one by one,
so no word can fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.attention import WINDOW, AttentionModel
from runscope.llm.components import save
from runscope.llm.text import SPACED_WORDS, pieces, text_bytes, word_hashes
from runscope.llm.token_ids import encoder

# Texts that propose frequent words.
WORD_SAMPLE = 4000
# Each training text is used in one of the rounds; a small corpus is used again
# until the model has seen so many windows.
ROUNDS, LEAST_WINDOWS = 4, 76_800
# Subword ids that a task trains on, on average, and how many of them at once.
IDS_PER_TASK, IDS_AT_ONCE = 1 << 23, 1 << 21
# Slices of the weights, each averaged by itself.
SLICES = 64
# Documents whose rare words one task counts, on average.
DOCUMENTS_PER_TASK = 20_000
_END = np.uint64(0)
_SCORED_AT_ONCE = 256

_PART = "kind int, key long, value double, n long"
_TEXT, _WORD, _TOTAL = 0, 1, 2


def _words(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Per piece of a batch (id, training, text): its rows, all their words with
    an end after each text, and the row of each word within the piece."""
    data, offsets = text_bytes(batch.column(2))
    for a, b in pieces(offsets):
        words, first = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], SPACED_WORDS)
        row = np.repeat(np.arange(b - a), np.diff(first))
        yield slice(a, b), np.concatenate([words, np.full(b - a, _END)]), np.concatenate([row, np.arange(b - a)])


def _sample(rows: DataFrame, size: int, salt: int) -> DataFrame:
    """About `size` rows, picked by a hash of their id where they are read."""
    share = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(share * float(max(1, rows.count())) < size)


def frequent_words(rows: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that a bounded sample holds twice or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, _ in _words(batch):
                word, n = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counted = _sample(rows, WORD_SAMPLE, 0).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    most = counted.orderBy(F.desc("n"), "word").limit(1 << 18)
    return np.sort(np.append(most.toPandas().word.to_numpy(np.int64).view(np.uint64), _END))


def _among(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each word in the sorted array `known`, and if it is there."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values at each of `size` places; also without values,
    where numpy would return integers."""
    return np.bincount(at, values, size).astype(np.float64)


def word_counts(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
    """What the corpus' word counts say, in rows of one of three kinds:
    per text, the sum of log10(count + 1) and the number of known words over
    its rare words; per frequent word, its count; and the totals of training
    words (`value`) and of distinct ones (`n`)."""
    tasks = max(1, -(-rows.count() // DOCUMENTS_PER_TASK))
    sent = rows.sparkSession.sparkContext.broadcast(frequent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = sent.value
        totals = np.zeros(len(frequent), np.int64)

        def rows_of(words: np.ndarray, texts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            task = (words >> np.uint64(40)) % np.uint64(tasks)
            order = np.argsort(task.astype(np.uint32), kind="stable")
            ends = np.searchsorted(task[order], np.arange(tasks + 1))
            words, texts, counts = words[order], texts[order], counts[order]
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(np.arange(tasks)), cut(words), cut(texts), cut(counts)], ["task", "words", "texts", "counts"])

        for batch in batches:
            names, training = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            held = []
            for part, words, row in _words(batch):
                at, often = _among(words, frequent)
                learn = training[part][row]
                totals += np.bincount(at[often & learn], minlength=len(frequent))
                held.append((words[~often], names[part][row][~often], learn[~often].astype(np.int64)))
            if held:
                yield rows_of(*map(np.concatenate, zip(*held)))
        # The marker -1 tells totals of frequent words from occurrences in texts.
        yield rows_of(frequent, np.full(len(frequent), -1), -1 - totals)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(w.as_py(), t.as_py(), n.as_py()) for batch in batches for w, t, n in zip(*(batch.column(k) for k in (1, 2, 3)))]
        words, texts, counts = (np.frombuffer(b"".join(x[k] for x in got), kind) for k, kind in enumerate((np.uint64, np.int64, np.int64)))
        known, at = np.unique(words, return_inverse=True)
        total, often = np.zeros(len(known), np.int64), np.zeros(len(known), bool)
        np.add.at(total, at, np.where(counts < 0, -1 - counts, counts))
        often[at[counts < 0]] = True
        rare = counts >= 0
        text, which = np.unique(texts[rare], return_inverse=True)
        c = total[at[rare]]
        out = [
            (_TEXT, text, _sums(which, np.log10(c + 1.0), len(text)), np.bincount(which, c > 0, len(text)).astype(np.int64)),
            (_WORD, known[often].view(np.int64), np.zeros(often.sum()), total[often]),
            (_TOTAL, np.zeros(1, np.int64), np.array([float(total.sum())]), np.array([(total > 0).sum()])),
        ]
        for kind, key, value, n in out:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(value), pa.array(n)], ["kind", "key", "value", "n"])

    dealt = rows.mapInArrow(deal, "task long, words binary, texts binary, counts binary").repartition(tasks, "task")
    return dealt.mapInArrow(count, _PART).groupBy("kind", "key").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))


def subword_counts(encoded: DataFrame, end_id: int) -> np.ndarray:
    """How often each subword id occurs in all texts of `encoded` (column
    `ids`), with an end after each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            totals += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), minlength=end_id + 1)
            totals[end_id] += batch.num_rows
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["subword", "n"])

    found = encoded.select("ids").mapInArrow(run, "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(end_id + 1, np.int64)
    counts[found.subword.to_numpy(np.int64)] = found.n.to_numpy(np.int64)
    return counts


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The texts' ids in lists of bounded size; longer texts are cut."""
    held, size = [], 0
    for batch in batches:
        for x in batch.column(0):
            ids = np.frombuffer(x.as_py(), np.uint32)
            for k in range(0, max(1, len(ids)), IDS_AT_ONCE):
                held.append(ids[k : k + IDS_AT_ONCE])
                size += len(held[-1]) + 1
                if size >= IDS_AT_ONCE:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _averaged_round(texts: DataFrame, model: AttentionModel, passes: int, rate: float) -> None:
    """Trains a copy of `model` in each task and moves `model` by the copies'
    mean change. A copy counts by the ids it has seen, and for the vector of a
    subword by how often it has seen that one."""
    sent = texts.sparkSession.sparkContext.broadcast(model)
    names = sorted(model.weights)
    flat = lambda weights: np.concatenate([weights[name].ravel() for name in names])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old = sent.value
        own = AttentionModel(old.base, old.end_id, {name: x.copy() for name, x in old.weights.items()})
        seen = np.zeros(len(own.weights["token"]), np.int64)
        for group in _text_groups(batches):
            own.fit(group, passes=passes, rate=rate)
            seen += np.bincount(np.concatenate(group), minlength=len(seen))
            seen[own.end_id] += len(group)
        if seen.any():
            share = {name: np.full(x.shape, seen.sum(), np.float32) for name, x in own.weights.items()}
            share["token"][:] = seen[:, None]
            shares = flat(share)
            change = (flat(own.weights) - flat(old.weights)) * shares
            cut = lambda x: pa.array([part.tobytes() for part in np.array_split(x, SLICES)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLICES)), cut(change), cut(shares)], ["slice", "change", "share"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, *parts in zip(*(column.to_pylist() for column in batch.columns)):
                sums[k] = sums.get(k, 0) + np.stack([np.frombuffer(x, np.float32) for x in parts]).astype(np.float64)
        mean = [(change / np.maximum(share, 1)).astype(np.float32).tobytes() for change, share in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(mean, pa.binary())], ["slice", "change"])

    learned = texts.mapInArrow(learn, "slice long, change binary, share binary").repartition("slice")
    found = sorted(map(tuple, learned.mapInArrow(average, "slice long, change binary").collect()))
    if found:
        change, at = np.frombuffer(b"".join(x for _, x in found), np.float32), 0
        for name in names:
            x = model.weights[name]
            model.weights[name] = x + change[at : at + x.size].reshape(x.shape)
            at += x.size


def train_attention_model(encoded: DataFrame, end_id: int) -> AttentionModel:
    """Trains on every text of `encoded`, given as subword ids in `ids`."""
    counts = subword_counts(encoded, end_id)
    model = AttentionModel.new(end_id + 1, end_id, counts)
    size = F.octet_length("ids") / 4 + 1
    windows = encoded.agg(F.sum(1 + F.greatest(F.lit(0), F.ceil((size - WINDOW) / WINDOW)))).first()[0]
    if not windows:
        return model
    tasks = -(-int(counts.sum()) // (ROUNDS * IDS_PER_TASK))
    for k in range(ROUNDS):
        texts = encoded.where(F.pmod(F.xxhash64("ids"), F.lit(ROUNDS)) == k).select("ids").coalesce(tasks)
        _averaged_round(texts, model, -(-LEAST_WINDOWS // int(windows)), 0.01 * (1 - k / ROUNDS))
    return model


def score_texts(docs: DataFrame, training: Column, tokenizer: str, end_id: int) -> DataFrame:
    """Per row of `docs`: `doc_id`, `training`, `n_tokens` (white-space separated
    words and an end), `n_known` of them that training texts hold, `train_tokens`
    (all words of training texts), `base_score` (log10 probability by add-one
    smoothed word counts) and `score` (by the attention model).

    `tokenizer` is a file for `token_ids.Encoder` and `end_id` an id above all
    of its ids' meaningful ones, used for a text's end. Null texts are empty.
    Document ids should be unique: rows that share one, or have none, get the
    base score of all their words together. Other columns play no part."""
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    frequent = frequent_words(rows)
    counted = save(word_counts(rows, frequent))
    table = counted.where(F.col("kind") == _WORD).select("key", "n").toPandas()
    known = np.zeros(len(frequent), np.int64)
    known[np.searchsorted(frequent, table.key.to_numpy(np.int64).view(np.uint64))] = table.n.to_numpy(np.int64)
    total = counted.where(F.col("kind") == _TOTAL).first()
    train_tokens, distinct = (int(total.value), total.n) if total else (0, 0)
    words_sent = docs.sparkSession.sparkContext.broadcast((frequent, known))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known = words_sent.value
        logs = np.log10(known + 1.0)
        for whole in batches:
            for k in range(0, whole.num_rows, _SCORED_AT_ONCE):
                batch = whole.slice(k, _SCORED_AT_ONCE)
                found = []
                for part, words, row in _words(batch):
                    at, often = _among(words, frequent)
                    n, at, size = row[often], at[often], part.stop - part.start
                    found.append((np.bincount(row, minlength=size), np.bincount(n, known[at] > 0, size).astype(np.int64), _sums(n, logs[at], size)))
                columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
                ids = [x.astype(np.uint32).tobytes() for x in encoder(tokenizer).encode(batch.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns, pa.array(ids, pa.binary())], ["id", "training", "n_tokens", "known", "logs", "ids"])

    columns = "id long, training boolean, n_tokens long, known long, logs double"
    encoded = save(rows.mapInArrow(encode, f"{columns}, ids binary"))
    model_sent = docs.sparkSession.sparkContext.broadcast(train_attention_model(encoded.where("training"), end_id))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, _SCORED_AT_ONCE):
                batch = whole.slice(k, _SCORED_AT_ONCE)
                found = model_sent.value.log10_probabilities([np.frombuffer(x, np.uint32) for x in batch.column(5).to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(found)], ["id", "training", "n_tokens", "known", "logs", "score"])

    scored = encoded.mapInArrow(score, f"{columns}, score double")
    rare = counted.where(F.col("kind") == _TEXT).select(F.col("key").alias("id"), "value", "n")
    base = F.col("logs") + F.coalesce("value", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))
    return scored.join(rare, "id", "left").select(
        F.when(F.col("id") != -(1 << 63), F.col("id")).alias("doc_id"), "training", "n_tokens", (F.col("known") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )
