"""Vector codes against plain k-means over all parts, on small made-up vectors."""

import numpy as np
import pytest

from tidemark.llm import vector_codes as vc

SCHEMA = "vec_id bigint, embedding array<float>, label string, code string, error int"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", 1) for i, v, label in rows], SCHEMA)


def plain(x):
    """Entries of every part and the nearest entry of every row, by comparing all with all."""
    parts = np.floor(x.astype(np.float32).astype(float) * 4096).astype(np.int64).reshape(len(x), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()

    def nearest():
        return np.array([[((parts[i, p] - books[p]) ** 2).sum(1).argmin() for p in range(8)] for i in range(len(x))])

    for _ in range(6):
        own = nearest()
        for p in range(8):
            for e in set(own[:, p]):
                books[p, e] = parts[own[:, p] == e, p].sum(0) // (own[:, p] == e).sum()
    own = nearest()
    errors = [sum(int(((parts[i, p] - books[p, own[i, p]]) ** 2).sum()) for p in range(8)) for i in range(len(x))]
    return books, [bytes(o.astype(np.uint8)).hex() for o in own], errors


@pytest.mark.parametrize("block,leaf", [(8192, 64), (150, 4)])
def test_equals_plain_k_means(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(vc, "BLOCK", block)
    monkeypatch.setattr(vc, "LEAF", leaf)
    rng = np.random.default_rng(8)
    x = rng.standard_normal((400, 16)) + rng.integers(0, 4, (400, 1))
    x[5], x[200:260] = x[3], x[200]  # equal entries, and many copies of one vector
    labels = [None if i % 5 == 0 else str(i % 3) for i in range(400)]
    coded, books = vc.compress_vectors(table(spark, zip(range(400), x.tolist(), labels)))
    expected, codes, errors = plain(x)
    assert (books == expected).all()
    got = {r.key: r for r in coded.collect()}
    assert [got[i].code for i in range(400)] == codes and [got[i].error for i in range(400)] == errors
    assert all(got[i].label_error == sum(e for e, other in zip(errors, labels) if other == labels[i]) for i in range(400))


def test_few_and_odd_rows(spark):
    odd = [(1, None, "a"), (2, [None] * 8, "a"), (3, [float("nan")] * 8, "a"), (4, [float("inf")] * 8, "a")]
    coded, _ = vc.compress_vectors(table(spark, odd + [(6, [1] * 8, "a"), (6, [1] * 8, "a"), (None, [0] * 7, None), (5, [0] * 8, "b")]))
    assert sorted((str(r.key), r.code, r.error, r.label_error) for r in coded.collect()) == [
        ("5", "00" * 8, 0, 0), ("6", "01" * 8, 0, 0), ("6", "01" * 8, 0, 0), ("None", "00" * 8, 0, 0)]
    assert vc.compress_vectors(table(spark, odd))[0].count() == 0
