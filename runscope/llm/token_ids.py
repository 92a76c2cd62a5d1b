"""Subword ids of texts, by a tokenizer file that every executor can read."""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte-level BPE splits texts by a pattern of which no match goes from a visible
# character on into white space, or from a letter on into a full stop or the
# like. So a run of (Unicode) white space with the word after it is always
# encoded alike, and so are a word and the punctuation that follows it.
_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_STOPS = ".,;:!?*$%&#)"
_LATIN = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_UNIT = re.compile(f"[{_SPACE}]*+(?:[^{_SPACE}{_STOPS}]*[{_LATIN}](?=[{_STOPS}])|[^{_SPACE}]++)|[{_SPACE}]++")
# A space and ASCII letters are one match, whose bytes the vocabulary writes as
# they are, but for the space.
_PLAIN = re.compile(" ?[a-zA-Z]+").fullmatch
_SPACE_SIGN = "\u0120"
_KEPT_WORDS = 3 << 19


class _Known(dict[str, bytes]):
    """Ids (uint32) of text units, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[unit] = found = array("I", self.encode(unit)).tobytes()
        return found


class Encoder:
    """Encodes whole texts with a tokenizer file: `.json` of the tokenizers
    library, or `.tiktoken` ranks of byte-level BPE. Words met before are taken
    from a memory of bounded size."""

    def __init__(self, path: str) -> None:
        if path.endswith(".tiktoken"):
            with open(path, "rb") as lines:
                ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            encode, self.by_word = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, True
        else:
            tokenizer = Tokenizer.from_file(path)
            kind = tokenizer.pre_tokenizer
            self.by_word = type(kind).__name__ == "ByteLevel" and not kind.add_prefix_space and tokenizer.normalizer is None
            added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
            self.by_word &= all(_UNIT.fullmatch(token) and not _PLAIN(token) for token in added)
            encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
            if self.by_word:
                merge, whole = tokenizer.model.tokenize, encode
                encode = lambda unit: [t.id for t in merge(unit.replace(" ", _SPACE_SIGN))] if _PLAIN(unit) else whole(unit)
        self.units = _Known(encode)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without any that a template would add."""
        return [np.frombuffer(self._bytes(text), np.uint32) for text in texts]

    def _bytes(self, text: str) -> bytes:
        if not self.by_word:
            return array("I", self.units.encode(text)).tobytes()
        return b"".join(map(self.units.__getitem__, _UNIT.findall(text)))


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
