"""Byte-level tokens against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from basketlab.llm import byte_bpe


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_tokens_equal_the_tiktoken_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = byte_bpe.ByteEncoder(open(path).read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", "<|endoftext|> it's Don'T  \n\n x²½", "a" * 50_000, " " * 3_000 + "b", "漢字" * 3_000,
             "".join(rng.choice("abcdefghij") for _ in range(100_000))]
    texts += ["".join(rng.choice("ab cdeé'st.!0\n漢ñ🙂\t ") for _ in range(150)) for _ in range(150)]
    tokens = list(encoder.tokens.values())
    texts += ["".join(rng.choice(tokens).decode(errors="ignore").strip() for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate([*texts, None])],
                                 "doc_id long, text string, decoded int, name string").repartition(3)
    encoded = byte_bpe.encode(docs, path)
    assert encoded.columns == [*docs.columns, "ids"]
    for r in byte_bpe.decode(encoded, path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_long_pieces_are_joined_at_any_cut(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = byte_bpe.ByteEncoder(open(path).read())
    rng = random.Random(2)
    pieces = ["".join(rng.choice("etaoins") for _ in range(rng.randrange(1, 90))).encode() for _ in range(300)]
    pieces += [b"\xff\x00" * 40, b"=" * 77]
    whole = [ids.tolist() for ids in encoder.encode_pieces(pieces)]
    for window in (1, 3, 16):
        monkeypatch.setattr(byte_bpe, "WINDOW", window)
        assert [ids.tolist() for ids in encoder.encode_pieces(pieces)] == whole


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    none = spark.createDataFrame([], "text string")
    assert byte_bpe.decode(byte_bpe.encode(none, path), path).count() == 0
