"""Calendar rules on literal instants, grids and lookback parsing."""

import datetime as dt

import pytest
from tidemark.functions import calendars as cal
from tidemark.functions import timefns as tf

D = dt.datetime


@pytest.fixture(scope="module")
def closures(spark):
    # Made-up closure list for the test: four 2024 holidays, valid through the year.
    rows = [("nyse-daily", dt.date(2024, m, d), dt.date(2024, 1, 1), dt.date(2024, 12, 31), "holiday")
            for m, d in [(1, 1), (1, 15), (7, 4), (12, 25)]]
    return spark.createDataFrame(rows, "calendar string, closed_date date, valid_from date, valid_to date, note string")


def instants(spark, values):
    return spark.createDataFrame([(v,) for v in values], "timestamp timestamp_ntz")


def test_everyday_only_exact_midnight_is_open(spark):
    cases = [D(2024, 1, 1, 12), D(2024, 1, 1, 0, 30), D(2024, 1, 1, 0, 0, 1), D(2024, 1, 1, 0, 0, 0, 1),
             D(2024, 1, 1)]
    got = [r[0] for r in cal.filter_open(instants(spark, cases), "timestamp", "everyday").collect()]
    assert got == [D(2024, 1, 1)]


NEXT_OPEN_CASES = [
    ("everyday", D(2024, 1, 1, 0, 0, 1), D(2024, 1, 2)),
    ("weekday", D(2024, 1, 5, 9, 30), D(2024, 1, 8)),
    ("weekday", D(2024, 1, 6), D(2024, 1, 8)),
    ("weekday", D(2024, 1, 7), D(2024, 1, 8)),
    ("always-open", D(2024, 1, 6, 15), D(2024, 1, 6, 15)),
    ("nyse-daily", D(2024, 1, 6), D(2024, 1, 8)),
    ("nyse-daily", D(2024, 1, 1), D(2024, 1, 2)),
    ("nyse-daily", D(2024, 1, 2, 9, 30), D(2024, 1, 3)),
    ("nyse-daily", D(2024, 1, 12, 17), D(2024, 1, 16)),
]


@pytest.mark.parametrize("calendar,start,expected", NEXT_OPEN_CASES)
def test_next_open(spark, closures, calendar, start, expected):
    out = cal.next_open(spark, instants(spark, [start]), "timestamp", calendar, closures)
    assert out.first()["next_open"] == expected


@pytest.mark.parametrize("calendar,start,expected", NEXT_OPEN_CASES)
def test_grid_anchor_agrees_with_next_open(spark, closures, calendar, start, expected):
    assert cal.first_open_at_or_after(spark, start, calendar, closures) == expected


def test_exchange_anchor_past_validity_is_none(spark, closures):
    assert cal.first_open_at_or_after(spark, D(2024, 12, 31, 1), "nyse-daily", closures) is None


def test_nyse_closed_days(spark, closures):
    cases = [D(2024, 1, 2), D(2024, 1, 6), D(2024, 1, 7), D(2024, 1, 1), D(2024, 1, 15), D(2024, 7, 4),
             D(2024, 12, 25), D(2024, 1, 2, 9, 30)]
    got = [r[0] for r in cal.filter_open(instants(spark, cases), "timestamp", "nyse-daily", closures).collect()]
    assert got == [D(2024, 1, 2)]


def test_nyse_outside_validity_is_an_error(spark, closures):
    with pytest.raises(cal.CalendarRangeError):
        cal.filter_open(instants(spark, [D(2025, 1, 2)]), "timestamp", "nyse-daily", closures)


@pytest.mark.parametrize("calendar,step,start,end,count", [
    ("everyday", "1d", D(2024, 1, 1), D(2024, 1, 3), 3),
    ("always-open", "1h", D(2024, 1, 1), D(2024, 1, 1, 2), 3),
    ("always-open", "1m", D(2024, 1, 1), D(2024, 1, 1, 0, 5), 6),
    ("always-open", "1s", D(2024, 1, 1), D(2024, 1, 1, 0, 0, 3), 4),
    ("everyday", "1d", D(2024, 1, 1), D(2024, 1, 1), 1),
    ("everyday", "1d", D(2024, 1, 2), D(2024, 1, 1), 0),
    ("weekday", "1d", D(2024, 1, 1), D(2024, 1, 7), 5),
    ("weekday", "1d", D(2024, 1, 6), D(2024, 1, 10), 3),
    ("weekday", "1d", D(2024, 1, 6), D(2024, 1, 7), 0),
    ("weekday", "1h", D(2024, 1, 1), D(2024, 1, 7), 5),
])
def test_grid_sizes(spark, closures, calendar, step, start, end, count):
    assert cal.calendar_grid(spark, calendar, step, start, end, closures).count() == count


def test_grid_keeps_the_phase_of_its_start(spark):
    a = cal.calendar_grid(spark, "always-open", "1h", D(2024, 1, 1, 9), D(2024, 1, 1, 12))
    b = cal.calendar_grid(spark, "always-open", "1h", D(2024, 1, 1, 9, 30), D(2024, 1, 1, 12))
    assert {r[0].minute for r in a.collect()} == {0}
    assert {r[0].minute for r in b.collect()} == {30}


def test_custom_calendar_grid_from_sessions(spark):
    # Made-up sessions for the test, listed out of order and once twice.
    rows = [("auction-2x", D(2024, 1, 2, 15, 30)), ("auction-2x", D(2024, 1, 2, 10)),
            ("auction-2x", D(2024, 1, 2, 10)), ("other", D(2024, 1, 2, 11))]
    sessions = spark.createDataFrame(rows, "calendar string, session_ts timestamp_ntz")
    grid = cal.calendar_grid(spark, "auction-2x", "1m", D(2024, 1, 1), D(2024, 1, 3), sessions=sessions)
    assert sorted(r[0] for r in grid.collect()) == [D(2024, 1, 2, 10), D(2024, 1, 2, 15, 30)]


@pytest.mark.parametrize("text,seconds", [("5d", 4 * 86400), ("24h", 23 * 3600), ("30m", 29 * 60), ("60s", 59),
                                          ("1d", 0), (None, 0)])
def test_lookback_offsets(spark, text, seconds):
    assert tf.lookback_offset_seconds(text) == seconds
    row = spark.createDataFrame([(text,)], "lb string").select(tf.lookback_offset_col("lb").alias("o")).first()
    assert row["o"] == seconds


@pytest.mark.parametrize("text", ["5x", "d", "0d", ""])
def test_bad_lookbacks(spark, text):
    with pytest.raises(ValueError):
        tf.lookback_offset_seconds(text)
    row = spark.createDataFrame([(text,)], "lb string").select(tf.lookback_kind_col("lb").alias("k"),
                                                               tf.lookback_offset_col("lb").alias("o")).first()
    assert row["k"] == "invalid" and row["o"] is None


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", D(2024, 1, 5)), ("2024-01-05T10:30", D(2024, 1, 5, 10, 30)),
    ("2024-01-05 10:30:15.5", D(2024, 1, 5, 10, 30, 15, 500000)), ("2024-01-05T10:30:00Z", None),
    ("2024-01-05T10:30:00+02:00", None), ("2024-02-30", None), ("05/01/2024", None), ("", None), (None, None),
])
def test_iso_parse_and_print(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string").select(tf.parse_iso("t").alias("ts"))
    row = df.select("ts", tf.format_iso("ts").alias("iso")).first()
    assert row["ts"] == expected
    if expected is not None:
        again = spark.createDataFrame([(row["iso"],)], "t string").select(tf.parse_iso("t")).first()[0]
        assert again == expected
        assert ("." in row["iso"]) == (expected.microsecond != 0)


def test_is_midnight_without_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = instants(spark, [D(2024, 3, 10), D(2024, 3, 10, 0, 0, 0, 1)]).select(tf.is_midnight("timestamp"))
    assert [r[0] for r in df.collect()] == [True, False]


def python_iso(text):
    """The ISO bound rule written directly in Python, as a brute-force statement of it."""
    import re
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return D(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def test_iso_rule_matches_a_python_statement_of_it(spark):
    import random
    rnd = random.Random(3)
    # Made-up bound texts: valid dates and times, impossible values, zones, odd separators.
    parts = ["2024-01-05", "2024-02-29", "2023-02-29", "2024-13-01", "2024-04-31", "0001-01-01", "2024-1-05"]
    times = ["", "T10:30", " 10:30", "T23:59:59", "T24:00", "T10:60", "T10:30:61", "T10:30:00.5", "T10:30:00.123456",
             "T10:30:00.1234567", "T10:30:00Z", "T10:30+02:00", "  10:30", "t10:30", "T1:30", "T10:30:00."]
    cases = sorted({rnd.choice(parts) + rnd.choice(times) for _ in range(400)} | {"", " 2024-01-05"})
    df = spark.createDataFrame([(c,) for c in cases] + [(None,)], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", tf.parse_iso("t").alias("ts")).collect()}
    for text, value in got.items():
        assert value == python_iso(text), text
