"""Hard negatives against a search of all rows, on small made-up vectors."""

import numpy as np
import pytest

from tidemark.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, key string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, 0.5, "x") for i, v, label in rows], SCHEMA)


def searched(rows):
    """The answer by comparing every anchor with every row."""
    x = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v, _ in rows}
    labels, out = {i: label for i, _, label in rows}, []
    for a in (i for i in x if i % 10 == 0):
        ranked = sorted((-int(x[a] @ x[i]), i) for i in x if i != a)
        for p, positive in [(-s, i) for s, i in ranked if labels[i] == labels[a]][:5]:
            fits = [(i, -s) for s, i in ranked if labels[i] != labels[a] and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(a, positive, rank, i, p, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(65_536, 4_096), (70, 9)])
def test_equals_a_search_of_all_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hn, "ASKER_BLOCK", blocks[1])
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 6)) * rng.uniform(0.2, 2, (300, 1))
    x[100:140] = x[100]  # copies tie
    rows = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(x)]
    df = table(spark, rows)
    assert sorted(map(tuple, hn.hard_negatives(df, df.where("vec_id % 10 = 0")).collect())) == searched(rows)


def test_rows_that_take_no_part(spark):
    good = [(10, [1, 0], 1), (11, [1, 0], 1), (12, [0.5, 0], 2), (13, [0.95, 0], 2), (14, [0.5], 2)]
    odd = [(20, None, 1), (21, [None, 1], 2), (22, [float("nan"), 1], 2), (23, [float("inf"), 1], 2), (24, [0.5, 0], None), (None, [0.5, 0], 2), (25, [5000, 0], 2)]
    df = table(spark, good + odd + good[:3])  # repeated rows count once; a short vector is filled with zeros
    found = sorted(map(tuple, hn.hard_negatives(df, df.where("vec_id % 10 = 0")).collect()))
    assert found == [(10, 11, 1, 12, 65536, 32768), (10, 11, 2, 14, 65536, 32768)]
    assert hn.hard_negatives(table(spark, odd), table(spark, odd)).count() == 0
    assert hn.hard_negatives(table(spark, []), table(spark, [])).count() == 0
