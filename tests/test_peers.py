"""Closest peers by daily returns against a pair-by-pair computation, on closes made up for the tests."""

import datetime as dt

import numpy as np

from tests.oracle import assert_same, data_dir
from tidemark.plans.peer_jobs import CORRELATED_PEERS_SQL, closest_peers, correlated_peers, daily_returns

FIRST = dt.date(2024, 1, 1)


def made_up_closes():
    """Tickers that follow two trends with gaps, one that never moves, one that is too short and two equal ones."""
    rng = np.random.default_rng(5)
    trends = rng.normal(0, 0.02, (2, 60))
    rows = []
    for t in range(14):
        moves = trends[t % 2] * (1 if t % 5 else -1) + rng.normal(0, 0.01, 60)
        close = 100 * np.cumprod(1 + moves)
        days = [d for d in range(60) if rng.random() > 0.08]
        rows += [(f"T{t:02d}", FIRST + dt.timedelta(d), float(close[d])) for d in days]
    rows += [("TWIN", day, 2 * close) for name, day, close in rows if name == "T03"]
    rows += [("FLAT", FIRST + dt.timedelta(d), 5.0) for d in range(60)]
    rows += [("SHORT", FIRST + dt.timedelta(d), 5.0 + d) for d in range(15)]
    return rows


def by_pairs(rows, k, least):
    closes = {}
    for name, day, close in rows:
        closes.setdefault(name, {})[day] = close
    back = dt.timedelta(1)
    changes = {n: {d: c / own[d - back] - 1 for d, c in own.items() if d - back in own} for n, own in closes.items()}
    out = []
    for name, own in changes.items():
        found = []
        for peer, other in changes.items():
            days = sorted(own.keys() & other.keys())
            a, b = [own[d] for d in days], [other[d] for d in days]
            if peer != name and len(days) >= least and len(set(a)) > 1 and len(set(b)) > 1:
                found.append((-round(float(np.corrcoef(a, b)[0, 1]), 9), peer, len(days)))
        out += [(name, i + 1, peer, -r, n) for i, (r, peer, n) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_peers_equal_a_comparison_pair_by_pair(spark):
    rows = made_up_closes()
    returns = daily_returns(spark.createDataFrame(rows, "ticker string, day date, close double"))
    expected = by_pairs(rows, 4, 20)
    assert ("T03", 1, "TWIN") in {r[:3] for r in expected} and not {"FLAT", "SHORT"} & {r[0] for r in expected}
    for block in (1_024, 5, 1):
        found = sorted((r.ticker, r.rank, r.peer, r.correlation, r.days) for r in closest_peers(returns, 4, 20, block).collect())
        assert [(*r[:3], r[4]) for r in found] == [(*r[:3], r[4]) for r in expected]
        assert np.allclose([r[3] for r in found], [r[3] for r in expected], atol=1e-8)
    assert closest_peers(returns.limit(0), 4, 20).count() == 0


def test_job_equals_its_statement(spark):
    for scale in ("sf0.001", "odd", "sf0.1"):
        assert_same(correlated_peers(spark, data_dir(scale)), data_dir(scale), CORRELATED_PEERS_SQL)
