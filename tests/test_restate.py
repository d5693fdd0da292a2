"""Rebuilding outdated rows and filling a whole catalog, on ticks and definitions made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_backfill import BAR, CATALOG, LINKS, TICKS
from tidemark.plans import backfill as bf
from tidemark.plans import catalog_fill, restate
from tidemark.plans.builders import Sources
from tidemark.sources.dataset_store import DatasetStore

D = dt.datetime
CLOSE, AVERAGE = [("ticker", "str"), ("close", "float")], [("ticker", "str"), ("average", "float")]
SESSIONS = "calendar string, session_ts timestamp_ntz"
CLOSURES = "calendar string, closed_date date, valid_from date, valid_to date, note string"


@pytest.fixture
def world(spark, tmp_path):
    def tick(i, day, price, arrived):
        return i, D(2024, 1, day, 12, i % 60), "AAA", price, 1, "V", arrived

    ticks = [tick(day, day, 10.0 + day, D(2024, 1, day, 13)) for day in range(1, 7)]
    ticks += [tick(20, 2, 50.0, D(2024, 2, 2)), tick(21, 3, None, D(2024, 2, 2))]  # late: one with a price, one without
    catalog = spark.createDataFrame([
        ("bars", "1", "everyday", "1d", dt.date(2024, 1, 1), "ticks_to_daily.py", list(BAR), False),
        ("close", "1", "everyday", "1d", dt.date(2024, 1, 1), "close.py", CLOSE, False),
        ("mavg", "1", "everyday", "1d", dt.date(2024, 1, 1), "mavg.py", AVERAGE, False),
        ("week", "1", "weekday", "1d", dt.date(2024, 1, 1), "ticks_to_daily.py", list(BAR), False),
        ("gap", "1", "everyday", "1d", dt.date(2024, 1, 1), "close.py", CLOSE, False),
        ("after", "1", "everyday", "1d", dt.date(2024, 1, 1), "mavg.py", AVERAGE, False),
        ("hand", "1", "everyday", "1d", dt.date(2024, 1, 1), "unknown.py", CLOSE, False),
    ], CATALOG)
    links = spark.createDataFrame([("close", "1", "bars", "1", None), ("mavg", "1", "close", "1", "2d"),
                                   ("gap", "1", "week", "1", None), ("after", "1", "gap", "1", "2d")], LINKS)
    sources = Sources(ticks=spark.createDataFrame(ticks, TICKS), closures=spark.createDataFrame([], CLOSURES), sessions=spark.createDataFrame([], SESSIONS))
    return catalog, links, sources, bf.load_definitions(catalog), DatasetStore(spark, str(tmp_path / "store"))


def closes(store, name, fields, value):
    return {(r.timestamp.day, r[value], r.created_at.year) for r in store.read(name, "1", fields).collect()}


def test_only_days_with_late_prices_are_restated_and_the_change_cascades(spark, world):
    catalog, links, sources, defs, store = world
    early = Sources(ticks=sources.ticks.where("tick_id < 20"))
    bf.backfill_chain(spark, store, catalog, links, "mavg", "1", "2024-01-01", "2024-01-06", early, created_at=D(2024, 1, 20))

    def broken(req):
        return req.instants.select("timestamp", F.lit("AAA").alias("ticker"), *[F.lit(float("nan")).alias(c) for c in ("open", "high", "low", "close")])

    arrived = sources.ticks.groupBy(F.date_trunc("day", "ts").cast("timestamp_ntz").alias("timestamp")).agg(F.max("received_at").alias("renewed_at"))
    before = closes(store, "bars", list(BAR), "close")
    with pytest.raises(bf.SchemaViolation):
        restate.rebuild_outdated(spark, store, defs[("bars", "1")], arrived, sources, "2024-01-01", "2024-01-06", builder=broken)
    assert closes(store, "bars", list(BAR), "close") == before

    span = (sources, "2024-01-01", "2024-01-06")
    new = restate.restate_late_days(spark, store, defs[("bars", "1")], *span, created_at=D(2025, 1, 1))
    assert [(r.timestamp, r.open, r.close) for r in new.collect()] == [(D(2024, 1, 2), 12.0, 50.0)]
    assert closes(store, "bars", list(BAR), "close") == {(d, 10.0 + d, 2024) for d in (1, 3, 4, 5, 6)} | {(2, 50.0, 2025)}
    assert restate.restate_late_days(spark, store, defs[("bars", "1")], *span).isEmpty()

    chain = [(defs[("close", "1")], defs[("bars", "1")], 0), (defs[("mavg", "1")], defs[("close", "1")], 86_400)]
    new = restate.cascade_rebuild(spark, store, chain, *span, created_at=D(2026, 1, 1))
    assert [(r.timestamp.day, r.close) for r in new["close"].collect()] == [(2, 50.0)]
    assert sorted((r.timestamp.day, r.average) for r in new["mavg"].collect()) == [(2, 30.5), (3, 31.5)]
    assert closes(store, "mavg", AVERAGE, "average") == {(1, 11.0, 2024), (2, 30.5, 2026), (3, 31.5, 2026)} | {(d, 9.5 + d, 2024) for d in (4, 5, 6)}
    assert all(rows.isEmpty() for rows in restate.cascade_rebuild(spark, store, chain, *span).values())


def test_a_failure_blocks_only_what_depends_on_it(spark, world, tmp_path):
    catalog, links, sources, defs, store = world
    failures = str(tmp_path / "failures")
    report = catalog_fill.fill_catalog(spark, store, catalog, links, sources, "2024-01-01", "2024-01-06", failures_path=failures)
    found = {r["name"]: tuple(r)[2:] for r in report.collect()}
    assert found == {"bars": ("built", 6, 6), "close": ("built", 6, 6), "mavg": ("built", 6, 6), "week": ("built", 5, 5),
                     "gap": ("failed", 6, 0), "after": ("blocked", 6, 0), "hand": ("no_source", 6, 0)}
    assert [tuple(r) for r in spark.read.parquet(failures).select("name", "dep_name", "timestamp").collect()] == [("gap", "week", D(2024, 1, 6))]
    again = {r["name"]: tuple(r)[2:] for r in catalog_fill.fill_catalog(spark, store, catalog, links, sources, "2024-01-01", "2024-01-06").collect()}
    assert again == found | {n: ("complete", 0, 0) for n in ("bars", "close", "mavg", "week")}


def test_build_order_and_cycles():
    deps = {("c", "1"): [("a", "1", 0), ("b", "1", 0)], ("b", "1"): [("a", "1", 0)]}
    assert bf.build_order(deps, [("c", "1")]) == [("a", "1"), ("b", "1"), ("c", "1")]
    with pytest.raises(ValueError):
        bf.build_order(deps | {("a", "1"): [("c", "1", 0)]}, [("c", "1")])
