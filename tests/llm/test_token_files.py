from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from runscope.llm import token_files
from runscope.llm.token_ids import Encoder
from tests.llm.rows import ODD_TEXTS, documents, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACED = [
    "a  b   c\n\n  d \t e\r\n", " leading", "trailing   ", "it's  we'll 12 345", "x\xa0 y\xa0  z", "a\x1cb \x1d! !\x1fc", "東京 は　 広い 🙂🙂", "\n\n\nx", "<|endoftext|> a<|endoftext|>b",
    "!\x85 x  y", "def f(x):\n    return  x  # twice\n\n\n",
]


def test_words_are_encoded_as_in_whole_texts(sf01):
    import pandas as pd

    texts = SPACED + [t or "" for t in ODD_TEXTS] + pd.read_parquet(f"{sf01}/documents.parquet").text.head(200).tolist()
    rng = random.Random(5)
    texts += ["".join(rng.choice(" \n\t\xa0\x1c　a1!'sé ") for _ in range(40)) for _ in range(3000)]
    whole = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    encoder = Encoder(PATH)
    assert encoder.by_word
    assert [x.tolist() for x in encoder.encode(texts)] == [e.ids for e in whole]


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], list(range(0, 70000, 7)), [5] * 64, [500] * 65])
def test_codes_give_back_every_id(ids):
    codes = token_files.Codes.from_bytes(token_files.Codes.of(np.array(ids, np.uint32)).to_bytes())
    assert codes.ids().tolist() == ids and len(codes) == len(ids)
    assert [codes[k] for k in range(len(ids))] == ids


def test_files_give_back_all_documents_in_order(spark, tmp_path):
    texts = ODD_TEXTS + SPACED + [words(s, 50 * s) for s in range(60)]
    docs = documents(spark, texts).repartition(7)
    token_files.write_tokens(docs, f"{tmp_path}/tokens", PATH, 2, segment_tokens=2000)
    assert token_files.read_segments(spark, f"{tmp_path}/tokens").count() > 10
    rows = sorted(token_files.token_index(spark, f"{tmp_path}/tokens").collect())
    start = 0
    for row, encoded in zip(rows, Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False), strict=True):
        ids = np.array([*encoded.ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents(spark, tmp_path):
    token_files.write_tokens(documents(spark, []), f"{tmp_path}/tokens", PATH, 2)
    assert token_files.token_index(spark, f"{tmp_path}/tokens").count() == 0
