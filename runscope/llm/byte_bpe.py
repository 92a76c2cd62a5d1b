"""Byte-level BPE ids of whole texts by the tiktoken library, and back to bytes.

The vocabulary is a local rank file. A text of any length is first cut where
the split pattern always ends a match, so the pieces are encoded by themselves
and their ids, joined, are those of the whole text.
"""

from __future__ import annotations

from base64 import b64decode
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from runscope.llm.token_ids import PATTERN

# Texts up to this many characters are encoded at once; white space of this
# length is encoded by itself, since the library's pattern search overflows on it.
PIECE = 1 << 16


@cache
def encoding(ranks: str) -> tiktoken.Encoding:
    """This process's encoding for a rank file: a base64 token and its rank a line."""
    with open(ranks, "rb") as lines:
        found = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=found, special_tokens={})


def encode_text(text: str, tokens: tiktoken.Encoding, piece: int = PIECE) -> list[int]:
    """The ids of a whole text, without special tokens.

    No match of the pattern goes from a visible character on into white space,
    so a text may be cut there. Of white space before a visible character, all
    but the last character is one match."""
    if len(text) <= piece:
        return tokens.encode_ordinary(text)
    ids, at, cut = [], 0, regex.compile(r"(?<=\S)\s")
    for gap in [*regex.finditer(rf"(?<!\s)\s{{{piece},}}", text), None]:
        end = gap.start() if gap else len(text)
        while at < end:
            safe = cut.search(text, at + piece, end) if end - at > piece else None
            stop = safe.start() if safe else end
            ids += tokens.encode_ordinary(text[at:stop])
            at = stop
        if gap:
            at = gap.end() - (gap.end() < len(text))
            ids += tokens._encode_single_piece(text[end:at])
    return ids


def encode(text: Column, ranks: str) -> Column:
    """The ids (array of int) of `text`; null and empty texts have none. `ranks`
    is the path of a rank file that every executor can read."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        tokens = encoding(ranks)
        found = [np.array(encode_text(t.as_py() or "", tokens), np.int32) for t in texts]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate([np.zeros(0, np.int32), *found]))

    return run(text.cast("string"))


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that `ids` stand for; null gives null. Ids that the rank file
    doesn't have stop the job."""

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        tokens, ends = encoding(ranks), lists.offsets.to_numpy()
        ids = lists.values.to_numpy(zero_copy_only=False)
        return pa.array([tokens.decode_bytes(ids[a:b].tolist()) if there else None for a, b, there in zip(ends[:-1], ends[1:], lists.is_valid().to_pylist())], pa.binary())

    return run(ids)
