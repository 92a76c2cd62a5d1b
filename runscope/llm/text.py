"""Texts inside tasks: Arrow columns as byte arrays, and words as hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in pieces of about this many bytes, so the arrays derived
# from them stay small whatever the size of the Arrow batch.
PIECE_BYTES = 2 << 20

# Lower-cased word bytes: digits, letters and every byte of a non-ASCII
# character. All other bytes map to 0 and separate words.
LETTERS_AND_DIGITS = np.zeros(256, np.uint8)
LETTERS_AND_DIGITS[0x30:0x3A] = np.arange(0x30, 0x3A)
LETTERS_AND_DIGITS[0x61:0x7B] = np.arange(0x61, 0x7B)
LETTERS_AND_DIGITS[0x41:0x5B] = np.arange(0x61, 0x7B)
LETTERS_AND_DIGITS[0x80:] = np.arange(0x80, 0x100)

# The same where only ASCII white space separates words. The zero byte takes
# the place of "A", which lower-casing frees.
SPACED_WORDS = np.arange(256, dtype=np.uint8)
SPACED_WORDS[0x41:0x5B] += 0x20
SPACED_WORDS[0] = 0x41
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = 0

_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column as one byte array, and the offset at
    which each starts (one more at the end). A null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding about `limit` bytes each; a longer text
    has a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = LETTERS_AND_DIGITS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (ASCII letters lower-cased) and, per text,
    the index of its first word (one more at the end). `word_bytes` gives each
    byte's code within words, or 0 where it separates them."""
    code = word_bytes[data]
    inside = code > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(data))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = code[starts[0] :].astype(np.uint64)
    terms *= _POWERS[within & 0xFFFF]
    hashes = np.add.reduceat(terms, starts - starts[0])
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    return hashes, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive words."""
    n = max(0, len(words) - length + 1)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k : k + n]
        out ^= out >> np.uint64(32)
    return out
