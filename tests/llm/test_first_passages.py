"""Passages kept in their first document only, against a search of every run of words."""

import random

import pytest

from tidemark.llm import first_passages as fp


def searched(docs):
    """``(n_words, n_removed, kept)`` of each document by looking up every run of words."""
    texts = {i: (t or "").encode().split() for i, t in docs}
    first, out = {}, {}
    for i in sorted(texts):
        words = texts[i]
        hit = set()
        for at in range(len(words) - fp.WORDS + 1):
            if first.setdefault(tuple(words[at:at + fp.WORDS]), i) < i:
                hit |= set(range(at, at + fp.WORDS))
        out[i] = (len(words), len(hit), b" ".join(w for n, w in enumerate(words) if n not in hit).decode())
    return out


def kept(df):
    return {r.key: (r.n_words, r.n_removed, r.kept) for r in fp.keep_first_passages(df).collect()}


@pytest.mark.parametrize("shard", [2_000, 2])
def test_equals_a_search_of_all_runs(spark, texts, monkeypatch, shard):
    monkeypatch.setattr(fp, "SHARD", shard)
    rng = random.Random(5)

    def words(n, of=400):
        return [f"w{rng.randrange(of)}é" for _ in range(n)]

    passages = [words(n) for n in (12, 13, 14, 30, 80)]
    docs = ["", None, " \t\n", "a b\x0bc", " ".join(passages[1]), " ".join(["same"] * 60), " ".join(["same"] * 14)]
    for _ in range(120):
        parts = [words(rng.randrange(20), 3 if rng.random() < 0.2 else 400) + rng.choice(passages) for _ in range(rng.randrange(5))]
        docs.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    docs += docs[10:40] + [" ".join(words(30_000))]
    assert kept(texts(docs)) == searched(list(enumerate(docs, 1)))


def test_rows_without_an_id_and_rows_that_share_one(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(20)) for c in "ab")
    df = spark.createDataFrame([(None, one), (3, one), (3, one + " x"), (3, two), (4, two)], "doc_id bigint, text string")
    found = sorted((str(r.key), r.n_words, r.n_removed) for r in fp.keep_first_passages(df).collect())
    assert found == [("3", 20, 0), ("3", 20, 0), ("3", 21, 0), ("4", 20, 20), ("None", 20, 0)]
    assert fp.keep_first_passages(df.where("doc_id > 9")).count() == 0
