"""Document quality by a byte-level convolutional network, trained in numpy.

The network reads a document's UTF-8 bytes as overlapping chunks that cover
all of it. Learned filters slide over each chunk and are max-pooled there; the
strongest and the mean response over all chunks then give one probability, so
a long document is judged by its whole text with bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.text import pieces, text_bytes

CHUNK, STEP = 256, 224
STRIDE, FILTERS = 4, 16
_HALF = STRIDE * 8
_CHUNKS_AT_ONCE = 2048


def chunk_starts(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start within their texts, and the chunks per text: chunks
    overlap, the last one reaches the text's end, and an empty text has one."""
    per = 1 + np.maximum(0, -(-(lengths - CHUNK) // STEP))
    return (np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)) * STEP, per


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of the texts as rows of bytes, zero past a text's end."""
    starts, per = chunk_starts(np.diff(offsets))
    at = np.repeat(offsets[:-1], per) + starts
    left = np.repeat(offsets[1:], per) - at
    places = at[:, None] + np.arange(CHUNK)
    rows = np.concatenate([data, np.zeros(CHUNK, np.uint8)])[np.minimum(places, len(data))]
    rows[np.arange(CHUNK) >= left[:, None]] = 0
    return rows, per


@dataclass
class ByteConvNet:
    """Filters over eight bytes (as bits), then one weight for each filter's
    strongest and one for its mean response."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def new(cls, seed: int = 7) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.12, (2 * _HALF, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), np.zeros(1, np.float32))

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Max-pooled filter responses per chunk, where they were found, and
        the chunks' bits as seen by the filters."""
        bits = np.unpackbits(chunks, axis=1).reshape(-1, _HALF).astype(np.float32)
        bits -= 0.5
        both = (bits @ np.hstack([self.filters[:_HALF], self.filters[_HALF:]])).reshape(len(chunks), -1, 2 * FILTERS)
        sums = both[:, :-1, :FILTERS] + both[:, 1:, FILTERS:]
        return np.maximum(sums.max(1) + self.bias, 0), sums, bits.reshape(len(chunks), -1, _HALF)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of a good document for each text."""
        rows, per = cut_chunks(data, offsets)
        pooled = np.concatenate([self.responses(rows[k : k + _CHUNKS_AT_ONCE])[0] for k in range(0, len(rows), _CHUNKS_AT_ONCE)])
        return 1 / (1 + np.exp(-(self._combined(pooled, per) @ self.weights + self.intercept).astype(np.float64)))

    @staticmethod
    def _combined(pooled: np.ndarray, per: np.ndarray) -> np.ndarray:
        first = np.cumsum(per) - per
        return np.hstack([np.maximum.reduceat(pooled, first), np.add.reduceat(pooled, first) / per[:, None].astype(np.float32)])

    def gradients(self, rows: np.ndarray, per: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss for texts given as chunks."""
        pooled, sums, bits = self.responses(rows)
        features = self._combined(pooled, per)
        error = (1 / (1 + np.exp(-(features @ self.weights + self.intercept))) - labels) / len(labels)
        back = np.repeat(error, per)[:, None]
        strongest = pooled == np.repeat(features[:, :FILTERS], per, axis=0)
        flow = back * (strongest * self.weights[:FILTERS] + self.weights[FILTERS:] / np.repeat(per, per)[:, None]) * (pooled > 0)
        place, chunk = sums.argmax(1), np.arange(len(rows))[:, None]
        seen = np.concatenate([bits[chunk, place], bits[chunk, place + 1]], axis=2)
        return [np.einsum("cfk,cf->kf", seen, flow, optimize=True), flow.sum(0), features.T @ error, np.array([error.sum()])]

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 1000, batch: int = 48, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
        """Trains on texts given as arrays of chunks, by Adam."""
        if not len(labels):
            return self
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.intercept[:] = np.log(share / (1 - share))
        rng, order = np.random.default_rng(seed), np.zeros(0, int)
        values = [self.filters, self.bias, self.weights, self.intercept]
        self.weights[:] = rng.normal(0, 0.1, len(self.weights))
        mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            if len(order) < batch:
                order = np.concatenate([order, rng.permutation(len(labels))])
            chosen, order = order[:batch], order[batch:]
            per = np.array([len(texts[i]) for i in chosen])
            for v, m, s, g in zip(values, mean, spread, self.gradients(np.concatenate([texts[i] for i in chosen]), per, labels[chosen])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self


def train_quality_model(docs: DataFrame, labels: DataFrame, label_column: str = "quality", max_documents: int = 6000, max_chunks: int = 16) -> ByteConvNet:
    """Learns the 0/1 labels of `labels` (`doc_id` and a label) from the texts.

    The sample is bounded: at most `max_documents` labelled documents, chosen
    by a hash of their id, with at most `max_chunks` chunks each, spread evenly
    over the whole text. Null labels and texts are left out. Without any
    labelled text the model gives every document probability one half."""
    chosen = labels.where(F.col(label_column).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label_column).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            out = []
            for a, b in zip(offsets[:-1], offsets[1:]):
                starts, _ = chunk_starts(np.array([b - a]))
                picked = starts[np.unique(np.linspace(0, len(starts) - 1, max_chunks).round().astype(int))]
                out.append(b"".join(data[a + s : min(b, a + s + CHUNK)].tobytes().ljust(CHUNK, b"\0") for s in picked))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["label", "chunks"])

    sample = texts.join(chosen, "doc_id").select("label", "text", "doc_id").mapInArrow(run, "label int, chunks binary").toPandas()
    # Tasks finish in any order; sorting makes the model depend on the rows only.
    sample = sample.sort_values(["label", "chunks"], ignore_index=True)
    return ByteConvNet.new().fit([np.frombuffer(x, np.uint8).reshape(-1, CHUNK) for x in sample.chunks], sample.label.to_numpy(np.float32))


def quality_score(model: ByteConvNet, text: Column) -> Column:
    """The model's probability (double) that `text` is a good document; null
    counts as empty. Every byte of the text is read."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array(np.concatenate([np.zeros(0), *(model.probabilities(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in pieces(offsets))]))

    return score(text)
