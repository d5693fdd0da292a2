"""Lookback windows and range joins against brute-force versions on small made-up rows."""

import datetime as dt
import random

from tidemark.functions import timefns as tf
from tidemark.operators import joins
from tidemark.operators.windows import trailing_mean, window_targets

D = dt.datetime


def brute_targets(instants, anchor, step, offset, end):
    grid = []
    t = anchor
    while t <= end:
        grid.append(t)
        t += dt.timedelta(seconds=step)
    return sorted((g, x) for x in instants for g in grid if g - dt.timedelta(seconds=offset) <= x <= g)


def test_window_targets_equal_brute_force(spark):
    rnd = random.Random(7)
    base = D(2024, 1, 1)
    # Made-up instants: midnights, off-grid instants and ones before the grid.
    xs = [base + dt.timedelta(minutes=rnd.randrange(-3 * 1440, 20 * 1440)) for _ in range(200)]
    xs += [base + dt.timedelta(days=k) for k in range(-2, 20)]
    for step, offset in [(86400, 4 * 86400), (86400, 0), (3600, 23 * 3600), (86400, 23 * 3600)]:
        df = spark.createDataFrame([(x,) for x in xs], "ts timestamp_ntz")
        got = sorted((r["timestamp"], r["ts"]) for r in
                     window_targets(df, "ts", D(2024, 1, 2), step, offset, D(2024, 1, 15)).collect())
        assert got == brute_targets(xs, D(2024, 1, 2), step, offset, D(2024, 1, 15))


def test_range_pairs_equal_brute_force(spark):
    rnd = random.Random(3)
    base = D(2024, 1, 1)
    left = sorted({base + dt.timedelta(hours=rnd.randrange(0, 400)) for _ in range(60)})
    right = [base + dt.timedelta(minutes=rnd.randrange(-600, 400 * 60)) for _ in range(150)]
    lf = spark.createDataFrame([(x,) for x in left], "l timestamp_ntz")
    rf = spark.createDataFrame([(x,) for x in right], "r timestamp_ntz")
    for offset in [0, 3600, 4 * 86400]:
        got = sorted((r["l"], r["r"]) for r in joins.range_pairs(lf, "l", rf, "r", offset).collect())
        want = sorted((a, b) for a in left for b in right if a - dt.timedelta(seconds=offset) <= b <= a)
        assert got == want
        anti = {r["l"] for r in joins.range_semi_join(lf, "l", rf, "r", offset, anti=True).collect()}
        assert anti == {a for a in left if not any(a - dt.timedelta(seconds=offset) <= b <= a for b in right)}


def test_range_join_plans_as_equi_join(spark):
    lf = spark.createDataFrame([(D(2024, 1, 2),)], "l timestamp_ntz")
    rf = spark.createDataFrame([(D(2024, 1, 1),)], "r timestamp_ntz")
    plan = joins.range_pairs(lf, "l", rf, "r", 86400)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_trailing_mean_rounds_half_up_and_keeps_nan(spark):
    # Made-up closes: a tie at x.xx5 and a NaN on one day.
    rows = [(D(2024, 1, 1), "A", 1.00), (D(2024, 1, 2), "A", 1.01), (D(2024, 1, 3), "B", float("nan")),
            (D(2024, 1, 1), "B", 2.0)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, ticker string, close double")
    out = {(r["timestamp"], r["ticker"]): r for r in
           trailing_mean(df, "ticker", "close", D(2024, 1, 1), tf.DAY_SECONDS, 4 * 86400, D(2024, 1, 8),
                         with_points=True).collect()}
    assert out[(D(2024, 1, 2), "A")]["average"] == 1.01  # 1.005 rounds up
    assert out[(D(2024, 1, 2), "A")]["points"] == 2
    assert out[(D(2024, 1, 5), "A")]["average"] == 1.01  # short window: one point left
    assert (D(2024, 1, 7), "A") not in out  # empty window gives no row
    assert out[(D(2024, 1, 3), "B")]["average"] != out[(D(2024, 1, 3), "B")]["average"]  # NaN
    assert out[(D(2024, 1, 2), "B")]["average"] == 2.0


def test_numbering_within_a_hot_group_equals_row_numbers(spark):
    from tidemark.operators.shapes import number_within

    # Made-up rows: one group holds almost all of them, ids arrive shuffled.
    rnd = random.Random(5)
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(3)] + [("mid", i) for i in range(40)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, id long").repartition(7)
    got = {(r["g"], r["id"]): r["n"] for r in number_within(df, "g", ["id"], "n").collect()}
    want = {}
    for g in {"hot", "cold", "mid"}:
        for n, i in enumerate(sorted(i for gg, i in rows if gg == g)):
            want[(g, i)] = n
    assert got == want


def test_pairs_with_a_sparse_grid_equal_brute_force(spark):
    rnd = random.Random(11)
    start, end = D(2024, 1, 2), D(2024, 1, 9)
    # Made-up instants, some twice, and a calendar that is open at a few of the grid's instants only.
    xs = [start + dt.timedelta(minutes=rnd.randrange(-1440, 9 * 1440)) for _ in range(400)] * 2
    df = spark.createDataFrame([(x,) for x in xs], "timestamp timestamp_ntz")
    for step, offset in [(60, 29 * 60), (3600, 0), (86400, 4 * 86400), (86400, 3600)]:
        steps = int((end - start).total_seconds()) // step
        opened = {start + dt.timedelta(seconds=step * rnd.randrange(steps + 1)) for _ in range(25)}
        grid = spark.createDataFrame([(x,) for x in opened], "timestamp timestamp_ntz")
        pairs = joins.lookback_pairs(grid, df, start, step, offset, end)
        got = sorted((r["timestamp"], r["dep_timestamp"]) for r in pairs.collect())
        assert got == [(t, x) for t, x in brute_targets(xs, start, step, offset, end) if t in opened]


def test_a_sparse_grid_does_not_copy_rows_for_closed_instants(spark):
    # Made-up rows at every minute of a day; only noon is open.
    df = spark.range(1440).selectExpr("timestamp_ntz'2024-01-02' + make_dt_interval(0, 0, id) AS timestamp").repartition(2)
    grid = spark.createDataFrame([(D(2024, 1, 2, 12),)], "timestamp timestamp_ntz")
    pairs = joins.lookback_pairs(grid, df, D(2024, 1, 2), 60, 29 * 60, D(2024, 1, 3))
    assert pairs.count() == 30
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan
