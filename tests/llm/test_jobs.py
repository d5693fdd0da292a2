"""The jobs over whole tables: digests and counts worked out again from the tables by plain means."""

import hashlib
import os
import re

import pytest
import tiktoken

from tidemark.llm import jobs
from tidemark.llm.byte_bpe import RANK_FILE, SPLIT, read_ranks, tokenizer_path
from tidemark.llm.token_counts import TOKENIZER_FILE, load_tokenizer


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def stored_texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha(data):
    return hashlib.sha256(data.encode()).hexdigest()


def test_benchmark_passages(spark, folder, stored_texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        item = words(row.text)
        for i in range(max(1, len(item) - 9) if item else 0):
            windows.setdefault(tuple(item[i:i + 10]), set()).add(str(row.item_id))
    sizes = {len(w) for w in windows}
    found = {r.doc_id: r for r in jobs.benchmark_passages(spark, folder).collect()}
    assert found.keys() == stored_texts.keys() and any(r.contaminated for r in found.values())
    for key, text in stored_texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if ids := windows.get(tuple(own[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= ids
        r = found[key]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_token_ids_and_counts(spark, folder, stored_texts):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(tokenizer_path(None, RANK_FILE)), special_tokens={})
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.token_round_trip(spark, folder).collect()}
    ids = {key: library.encode_ordinary(text) for key, text in stored_texts.items()}
    assert found == {key: (len(ids[key]), sha(" ".join(map(str, ids[key]))), sha(text)) for key, text in stored_texts.items()}
    tokenizer = load_tokenizer(tokenizer_path(None, TOKENIZER_FILE))
    counts = {key: len(tokenizer.encode(text, add_special_tokens=False).ids) for key, text in stored_texts.items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.token_lengths(spark, folder).collect()} == {
        key: (len(text.encode()), counts[key], counts[key] > 1024) for key, text in stored_texts.items()}


def test_repeated_passages(spark, folder, stored_texts):
    texts, places = {k: t.encode() for k, t in stored_texts.items()}, {}
    for text in texts.values():
        for i in range(len(text) - 399):
            place = hash(text[i:i + 400])
            places[place] = places.get(place, 0) + 1
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.repeated_passages(spark, folder).collect()}
    for key, text in texts.items():
        covered = bytearray(len(text))
        for i in range(len(text) - 399):
            if places[hash(text[i:i + 400])] > 1:
                covered[i:i + 400] = b"\1" * 400
        kept = bytes(b for b, c in zip(text, covered) if not c)
        spans = len(re.findall(b"\1+", covered))
        assert found[key] == (len(text), sum(covered), spans, hashlib.sha256(kept).hexdigest())
