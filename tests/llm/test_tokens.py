"""Tokenizers against the public libraries."""

import random

import pytest
import tiktoken

from tidemark.llm import byte_bpe, token_counts
from tidemark.llm.byte_bpe import RANK_FILE, SPLIT, decode_ids, encode_texts, read_ranks, tokenizer_path
from tidemark.llm.token_counts import TOKENIZER_FILE, count_tokens, frequent_pieces, load_tokenizer

ODD = ["", None, " ", "a", "   x", "x   ", "it's we'll 'tis", "äöü ß 中文 \U0001f600\U0001f601", "\r\n\t \n\n", "a" * 3000, "=" * 700, "1234567 89",
       "before <|endoftext|> after", "é ‍\u0000 end"]


@pytest.fixture(scope="module")
def values():
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("aeinrst  ion'\n0=é中") for _ in range(200)) for _ in range(60)]


@pytest.mark.parametrize("file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library_and_decode_to_the_text(texts, values, file):
    ranks = read_ranks(tokenizer_path(None, file))
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in decode_ids(encode_texts(texts(values), ranks=file), ranks=file).collect():
        text = values[r.doc_id - 1] or ""
        assert r.ids == library.encode_ordinary(text) and r.text == text


def test_small_tables_change_nothing(monkeypatch, values):
    for name in ("STATES", "PAIRS", "PIECES"):
        monkeypatch.setattr(byte_bpe, name, 20)
    ranks = read_ranks(tokenizer_path(None, RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.Encoder(ranks)
    assert all(encoder.encode(t or "") == library.encode_ordinary(t or "") for t in values)


def test_counts_equal_the_library(texts, values):
    tokenizer = load_tokenizer(tokenizer_path(None, TOKENIZER_FILE))
    for r in count_tokens(texts(values)).collect():
        text = values[r.doc_id - 1] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))
    assert count_tokens(texts([])).count() == 0
    assert encode_texts(texts([])).count() == 0


def test_frequent_pieces_come_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", 2)
    sorted_by_language = [("one one",)] * 2100 + [("zwei" + " zwei" * 9,)] * 2100
    assert frequent_pieces(spark.createDataFrame(sorted_by_language, "value string")) == [" zwei", " one"]


def test_counts_do_not_depend_on_the_sample(texts, monkeypatch):
    values = [f"word{i} und so weiter {'x' * i}" for i in range(200)] + [None]
    before = {r.doc_id: r.n_tokens for r in count_tokens(texts(values)).collect()}
    monkeypatch.setattr(token_counts, "SAMPLE_TEXTS", 3)
    assert {r.doc_id: r.n_tokens for r in count_tokens(texts(values)).collect()} == before
