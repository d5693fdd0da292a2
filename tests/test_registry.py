"""Registry rules, build levels and required ranges on made-up definitions."""

import datetime as dt

from tidemark.plans import registry_jobs as rj

FIELDS = [("ticker", "str"), ("close", "float")]
CATALOG = "name string, version string, calendar string, granularity string, start_date date, builder string, " \
          "fields array<struct<name:string,type:string>>, env_vars boolean"
LINKS = "name string, version string, dep_name string, dep_version string, lookback string"


def catalog(spark, rows):
    return spark.createDataFrame([(n, v, c, g, s, "b.py", FIELDS, False) for n, v, c, g, s in rows], CATALOG)


def test_every_rule(spark):
    # Made-up definitions that break each rule once.
    day = dt.date(2024, 1, 1)
    cat = catalog(spark, [("base", "1.0.0", "everyday", "1d", day), ("fine", "1.0.0", "always-open", "1h", day),
                          ("late", "1.0.0", "everyday", "1d", dt.date(2024, 2, 1)),
                          ("early", "1.0.0", "everyday", "1d", day), ("a", "1.0.0", "everyday", "1d", day),
                          ("b", "1.0.0", "everyday", "1d", day), ("odd", "1.0.0", "lunar", "2d", day)])
    links = spark.createDataFrame([
        ("base", "1.0.0", "ghost", "9.9.9", None),        # unknown dependency
        ("fine", "1.0.0", "base", "1.0.0", "5d"),         # finer than its dependency
        ("early", "1.0.0", "late", "1.0.0", "0d"),        # starts earlier, bad lookback
        ("a", "1.0.0", "b", "1.0.0", None), ("b", "1.0.0", "a", "1.0.0", None),  # a cycle
    ], LINKS)
    sessions = spark.createDataFrame([("auction-2x", dt.datetime(2024, 1, 2, 10))], "calendar string, session_ts timestamp_ntz")
    got = {tuple(r) for r in rj.check_registry(spark, cat, links, sessions).collect()}
    assert got == {
        ("base", "1.0.0", "unknown_dependency", "ghost"),
        ("fine", "1.0.0", "finer_than_dependency", "base"),
        ("early", "1.0.0", "starts_before_dependency", "late"),
        ("early", "1.0.0", "bad_lookback", "late"),
        ("a", "1.0.0", "cycle", None), ("b", "1.0.0", "cycle", None),
        ("odd", "1.0.0", "unknown_calendar", None), ("odd", "1.0.0", "bad_granularity", None),
    }


def test_levels_with_a_cycle_and_a_missing_dependency(spark):
    day = dt.date(2024, 1, 1)
    cat = catalog(spark, [(n, "1", "everyday", "1d", day) for n in ["root", "mid", "top", "x", "y", "z", "lost"]])
    links = spark.createDataFrame([("mid", "1", "root", "1", None), ("top", "1", "mid", "1", "5d"),
                                   ("top", "1", "root", "1", None), ("x", "1", "y", "1", None),
                                   ("y", "1", "x", "1", None), ("z", "1", "x", "1", None),
                                   ("lost", "1", "nowhere", "1", None)], LINKS)
    got = {r["name"]: r["level"] for r in rj.build_levels(cat, links).collect()}
    assert got == {"root": 0, "mid": 1, "top": 2, "x": None, "y": None, "z": None, "lost": None}


def test_required_ranges_take_the_widest_path(spark):
    day = dt.date(2024, 1, 1)
    cat = catalog(spark, [("sig", "1", "everyday", "1d", day), ("avg", "1", "everyday", "1d", day),
                          ("close", "1", "everyday", "1d", day), ("bars", "1", "everyday", "1d", dt.date(2024, 1, 3))])
    links = spark.createDataFrame([("sig", "1", "avg", "1", "3d"), ("sig", "1", "close", "1", "7d"),
                                   ("avg", "1", "close", "1", "5d"), ("close", "1", "bars", "1", None)], LINKS)
    got = {r["name"]: (r["range_start"], r["range_end"]) for r in
           rj.closure_ranges(spark, cat, links, "sig", "1", "2024-01-20", "2024-01-25").collect()}
    d = dt.datetime
    assert got == {"sig": (d(2024, 1, 20), d(2024, 1, 25)), "avg": (d(2024, 1, 18), d(2024, 1, 25)),
                   "close": (d(2024, 1, 14), d(2024, 1, 25)), "bars": (d(2024, 1, 14), d(2024, 1, 25))}
    clamped = {r["name"]: r["range_start"] for r in
               rj.closure_ranges(spark, cat, links, "sig", "1", "2024-01-05", "2024-01-25").collect()}
    assert clamped["bars"] == d(2024, 1, 3) and clamped["close"] == d(2024, 1, 1)
