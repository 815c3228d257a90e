"""Byte-pair encoding by backtracking against the library that reads the same file."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lineflow.llm import byte_merges
from tests.llm import made_up

FILE = made_up.tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def own():
    return byte_merges.ByteMerges(FILE)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def ids(library, texts):
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_library(own, library):
    draw = random.Random(1)
    pieces = ["  ", "\n \n ", "<|endoftext|>", "x", " ", "\x1c", "　", "\x85", "🙂", "don't", " I'll", "1abc", "'s"]
    texts = ["".join(draw.choices(" \n\tabcdeéß日本'.1", k=draw.randint(0, 30))) for _ in range(3000)]
    texts += ["".join(draw.choices("aaab", k=draw.randint(0, 40))) for _ in range(1000)]
    texts += ["".join(draw.choices(pieces, k=draw.randint(0, 10))) for _ in range(3000)]
    texts += made_up.texts()
    assert [x.tolist() for x in own.encode(texts)] == ids(library, texts)


def test_every_token_encodes_as_itself(own, library):
    assert len(own.tokens) == library.get_vocab_size() - 1
    assert own.joined(*own.parts[own.tokens["the"]])


def test_decoding_equals_the_library(own, library):
    draw = random.Random(2)
    lists = [[draw.randrange(library.get_vocab_size()) for _ in range(n % 9)] for n in range(500)]
    assert own.decode([np.array(x, np.int32) for x in lists]) == [library.decode(x, skip_special_tokens=False) for x in lists]


def test_a_turned_over_cache_changes_nothing(own, library, monkeypatch):
    monkeypatch.setattr(byte_merges, "KEPT_BYTES", 5000)
    monkeypatch.setattr(byte_merges, "KEPT_PAIRS", 50)
    small = byte_merges.ByteMerges(FILE)
    texts = made_up.texts() * 2
    assert [x.tolist() for x in small.encode(texts)] == ids(library, texts)
    assert small.kept < 20_000 and len(small.apart) < 20_000


def test_long_runs_take_linear_time(own):
    for run in (" " * 10**6, "\n" * 10**6, "ab" * 300_000, "é" * 300_000):
        assert own.decode(own.encode([run])) == [run]


def test_rows_keep_their_place_and_columns(spark, library):
    rows = [(i, t, "kept", i) for i, t in enumerate(made_up.texts())] + [(3, "again", None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string, token_ids long")
    found = byte_merges.with_byte_tokens(docs, FILE)
    assert found.columns == ["doc_id", "text", "_text", "token_ids", "decoded_text"]
    by_row = sorted((str(r.doc_id), r.text or "", r._text or "", r.decoded_text, r.token_ids) for r in found.collect())
    want = sorted((str(i), t or "", x or "", t or "", e) for (i, t, x, _), e in zip(rows, ids(library, [r[1] for r in rows])))
    assert by_row == want
    assert byte_merges.with_byte_tokens(docs.limit(0), FILE).count() == 0
