"""User code: retries with backoff, and the checks on what it emits."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidemark.plans.backfill import SchemaViolation, backfill
from tidemark.plans.builders import Definition, Sources
from tidemark.plans.user_code import call_with_retries, run_user_code, stored_by
from tidemark.sources.dataset_store import DatasetStore


def test_flaky_call_recovers_after_backoff():
    waits, calls = [], []

    def flaky(row):
        calls.append(1)
        if len(calls) < 3:
            raise ConnectionError("made-up transient failure")
        return [{"v": 1}]

    assert call_with_retries(flaky, {}, sleep=waits.append) == [{"v": 1}]
    assert waits == [2, 4]


def test_call_that_keeps_failing_raises_after_five_retries():
    waits = []

    def broken(row):
        raise TimeoutError("made-up permanent failure")

    with pytest.raises(TimeoutError):
        call_with_retries(broken, {}, sleep=waits.append)
    assert waits == [2, 4, 8, 16, 32]


def test_rows_are_checked_and_typed(spark):
    # Made-up grid and user function for the test.
    grid = spark.createDataFrame([(dt.datetime(2024, 1, d),) for d in (1, 2, 3)], "timestamp timestamp_ntz")

    def emit(row):
        return [{"ticker": "A", "n": row["timestamp"].day}] * (row["timestamp"].day - 1)

    out = run_user_code(grid, emit, [("ticker", "str"), ("n", "int")], backoff=())
    assert sorted((r["timestamp"].day, r["pos"], r["n"]) for r in out.collect()) == [(2, 0, 2), (3, 0, 3), (3, 1, 3)]

    def wrong(row):
        return [{"ticker": "A", "n": 1.5}]

    with pytest.raises(SchemaViolation):
        run_user_code(grid, wrong, [("ticker", "str"), ("n", "int")], backoff=())


def test_fetched_replies_feed_the_close_parsing(spark):
    from tidemark.plans.user_code import fetch_replies
    from tidemark.sources.vendor import vendor_closes

    attempts = {}

    def fetch(ticker, date):
        # Made-up vendor: the first call for AAA is rate limited, BBB has no data, CCC has a text close.
        attempts[(ticker, date)] = attempts.get((ticker, date), 0) + 1
        if ticker == "AAA" and attempts[(ticker, date)] == 1:
            return 429, None
        if ticker == "BBB":
            return 200, "[]"
        close = '" 12.5 "' if ticker == "CCC" else "10"
        return 200, f'[{{"date": "{date}", "close": {close}}}]'

    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    pairs = spark.createDataFrame([(d, t) for d in days for t in ["AAA", "BBB", "CCC"]], "session_date date, ticker string")
    replies = fetch_replies(pairs, fetch, concurrency=2, backoff=(0, 0))
    sessions = spark.createDataFrame([(d,) for d in days], "date date")
    closes, quarantine = vendor_closes(replies, sessions)
    got = sorted((r["timestamp"].day, r["ticker"], r["close"]) for r in closes.collect())
    assert got == [(2, "AAA", 10.0), (2, "CCC", 12.5), (3, "AAA", 10.0), (3, "CCC", 12.5)]
    assert quarantine.count() == 0


def test_dependent_builder_split_by_key_gives_the_same_rows(spark):
    import os

    from tidemark.plans.user_code import dependent_builder

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    whole = dependent_builder(spark, folder, backoff=())
    split = dependent_builder(spark, folder, backoff=(), split_by=["ticker"])
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_rows_of_user_code_are_stored_like_built_ones(spark, tmp_path):
    """Closes are made up for the test; one ticker misses a day."""
    closes = [(day, ticker, 10.0 + 1.37 * day * (k + 1)) for day in range(1, 8) for k, ticker in enumerate(["AAA", "BBB"])
              if (day, ticker) != (4, "BBB")]
    close = Definition("close", "1", "everyday", "1d", dt.datetime(2024, 1, 1), "close.py", (("ticker", "str"), ("close", "float")))
    mean = Definition("mavg", "1", "everyday", "1d", dt.datetime(2024, 1, 1), "mavg.py", (("ticker", "str"), ("average", "float")))

    def given(req):
        rows = spark.createDataFrame([(dt.datetime(2024, 1, d), t, round(c, 2)) for d, t, c in closes],
                                     "timestamp timestamp_ntz, ticker string, close double")
        return rows.join(req.instants, "timestamp", "left_semi")

    def average(row):
        values = [Decimal(str(r["close"])) for r in row["close_rows"]]
        return [{"ticker": row["ticker"], "average": float((sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP))}]

    def fill(store, definition, deps, builder=None):
        return backfill(spark, store, definition, deps, Sources(), "2024-01-01", "2024-01-07", builder)

    found = []
    for label, builder in (("built", None), ("user", stored_by(average, backoff=()))):
        store = DatasetStore(spark, str(tmp_path / label))
        fill(store, close, [], given)
        if builder:
            with pytest.raises(SchemaViolation):
                fill(store, mean, [(close, 2 * 86400)], stored_by(lambda row: [{"ticker": row["ticker"], "average": "high"}], backoff=()))
            assert store.read("mavg", "1", list(mean.fields)).count() == 0
        fill(store, mean, [(close, 2 * 86400)], builder)
        assert fill(store, mean, [(close, 2 * 86400)], builder).count() == 0
        rows = store.read("mavg", "1", list(mean.fields)).select("timestamp", "row_idx", "ticker", "average")
        found.append(sorted(map(tuple, rows.collect())))
    assert found[0] == found[1] and len(found[0]) == 14
    assert found[1][0] == (dt.datetime(2024, 1, 1), 0, "AAA", 11.37)


def test_windows_reach_user_code_without_becoming_python_objects_at_once(spark):
    # Made-up grid: one window of 50,000 rows, and one instant without a window.
    grid = spark.sql("""SELECT timestamp_ntz'2024-01-02' AS timestamp, transform(sequence(1, 50000), i ->
                          named_struct('timestamp', timestamp_ntz'2024-01-01', 'n', i)) AS rows
                        UNION ALL SELECT timestamp_ntz'2024-01-03', NULL""")

    def look(row):
        rows = row["rows"]
        if rows is None:
            return []
        held = sum(isinstance(v, dict) for v in getattr(rows, "flat", ()))
        return [{"held": held, "count": len(rows), "total": sum(r["n"] for r in rows), "last": rows[-1]["n"],
                 "cut": [r["n"] for r in rows[2:4]][1], "day": rows[0]["timestamp"].day}]

    fields = [(n, "int") for n in ("held", "count", "total", "last", "cut", "day")]
    (row,) = run_user_code(grid, look, fields, backoff=()).collect()
    assert tuple(row)[2:] == (0, 50000, 1250025000, 50000, 4, 1)
