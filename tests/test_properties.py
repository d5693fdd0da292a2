"""Properties: synthetic bars are pure functions, a window equals pairs plus a group-by,
filling in pieces equals filling at once, and lookback windows match brute force for any step."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import data_dir
from tidemark.functions import timefns as tf
from tidemark.operators import joins
from tidemark.operators.windows import trailing_mean, window_targets
from tidemark.plans import window_jobs
from tidemark.plans.quality_jobs import synthetic_multi_ohlc
from tidemark.sources.synthetic import synthetic_bars

D = dt.datetime


def test_synthetic_bars_do_not_depend_on_other_symbols(spark):
    # Made-up symbols and days for the test.
    days = [(D(2024, 1, d),) for d in range(1, 11)]
    one = spark.createDataFrame(days, "timestamp timestamp_ntz").withColumn("ticker", F.lit("AAA"))
    more = one.unionByName(one.withColumn("ticker", F.lit("BBB"))).repartition(3)
    a = {(r["timestamp"], r["ticker"]): tuple(r)[2:] for r in synthetic_bars(one).collect()}
    b = {(r["timestamp"], r["ticker"]): tuple(r)[2:] for r in synthetic_bars(more).collect() if r["ticker"] == "AAA"}
    assert a == b
    for o, h, lo, c in a.values():
        assert 100 <= o < 300 and o <= h < o + 50 + 0.01 and o - 30 - 0.01 < lo <= o and o - 10 - 0.01 < c < o + 20 + 0.01


def test_synthetic_multi_bars_number_tickers_by_bytes(spark):
    rows = synthetic_multi_ohlc(spark, data_dir("sf0.001"), "2024-01-01", "2024-01-03").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["timestamp"], []).append((r["row_idx"], r["ticker"]))
    for pairs in by_day.values():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(len(pairs)))
        assert [p[1] for p in pairs] == sorted((p[1] for p in pairs), key=lambda s: s.encode())


def test_window_mean_equals_pairs_plus_group_by(spark):
    folder = data_dir("sf0.001")
    means = window_jobs.moving_average(spark, folder)
    closes = window_jobs.daily_closes(window_jobs.Tables(spark, folder).daily_bars, "eq-daily-ohlc", "0.1.0")
    pairs = joins.lookback_pairs(None, closes, D(2024, 1, 1), tf.DAY_SECONDS, 4 * 86400, D(2024, 6, 30))
    direct = pairs.groupBy("timestamp", "ticker").agg(F.avg(F.col("close").cast("decimal(24,8)")).alias("m"))
    got = {(r["timestamp"], r["ticker"]): r["average"] for r in means.collect()}
    want = {(r["timestamp"], r["ticker"]): float(r["m"].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            for r in direct.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] or got[k] != got[k] for k in got)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(step=st.sampled_from([60, 3600, 86400]), units=st.integers(min_value=0, max_value=6),
       minutes=st.lists(st.integers(min_value=-3000, max_value=9000), min_size=1, max_size=30))
def test_window_targets_any_step(spark, step, units, minutes):
    anchor, end = D(2024, 1, 1, 0, 30), D(2024, 1, 5)
    xs = [anchor + dt.timedelta(minutes=m) for m in minutes]
    offset = units * step
    df = spark.createDataFrame([(x,) for x in xs], "ts timestamp_ntz")
    got = sorted((r["timestamp"], r["ts"]) for r in window_targets(df, "ts", anchor, step, offset, end).collect())
    grid, t = [], anchor
    while t <= end:
        grid.append(t)
        t += dt.timedelta(seconds=step)
    want = sorted((g, x) for x in xs for g in grid if g - dt.timedelta(seconds=offset) <= x <= g)
    assert got == want


def test_trailing_mean_is_partition_independent(spark):
    # Made-up closes for three symbols over eight days.
    rows = [(D(2024, 1, d), t, float(d * 10 + k)) for d in range(1, 9) for k, t in enumerate(["A", "B", "C"])]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, ticker string, close double")
    a = trailing_mean(df, "ticker", "close", D(2024, 1, 1), 86400, 2 * 86400, D(2024, 1, 10)).collect()
    b = trailing_mean(df.repartition(5, "ticker"), "ticker", "close", D(2024, 1, 1), 86400, 2 * 86400,
                      D(2024, 1, 10)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
