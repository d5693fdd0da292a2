"""Backfill, chain, dry run and delete invariants on a store in a fresh folder.

All ticks and definitions here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import backfill as bf
from tidemark.plans.builders import Definition, Sources
from tidemark.sources.dataset_store import DatasetStore, NoRowsInRange
from tidemark.sources.stored import DatasetNotFound

D = dt.datetime
BAR = (("ticker", "str"), ("open", "float"), ("high", "float"), ("low", "float"), ("close", "float"))
CATALOG = "name string, version string, calendar string, granularity string, start_date date, builder string, " \
          "fields array<struct<name:string,type:string>>, env_vars boolean"
LINKS = "name string, version string, dep_name string, dep_version string, lookback string"
TICKS = "tick_id long, ts timestamp_ntz, ticker string, price double, size long, venue string, received_at timestamp_ntz"


@pytest.fixture(scope="module")
def world(spark):
    ticks = []
    tid = 0
    for day in range(1, 7):
        for k, ticker in enumerate(["AAA", "BBB"]):
            for minute, price in [(600, 10.0 + day + k), (700, 11.0 + day + k), (800, 9.5 + day + k)]:
                tid += 1
                ts = D(2024, 1, day) + dt.timedelta(minutes=minute)
                ticks.append((tid, ts, ticker, price, 100, "V", ts))
    ticks.append(ticks[0])                                                     # a redelivered print
    ticks.append((999, D(2024, 1, 2, 12), "AAA", None, None, None, D(2024, 1, 2, 12)))  # no price
    catalog = spark.createDataFrame([
        ("bars", "1", "everyday", "1d", dt.date(2024, 1, 1), "ticks_to_daily.py", list(BAR), False),
        ("close", "1", "everyday", "1d", dt.date(2024, 1, 1), "close.py", [("ticker", "str"), ("close", "float")], False),
        ("mavg", "1", "everyday", "1d", dt.date(2024, 1, 1), "mavg.py", [("ticker", "str"), ("average", "float")], False),
        ("wk", "1", "weekday", "1d", dt.date(2024, 1, 1), "ticks_to_daily.py", list(BAR), False),
    ], CATALOG)
    links = spark.createDataFrame([("close", "1", "bars", "1", None), ("mavg", "1", "close", "1", "5d")], LINKS)
    sources = Sources(ticks=spark.createDataFrame(ticks, TICKS))
    return catalog, links, sources, bf.load_definitions(catalog)


def fresh_store(spark, tmp_path, label):
    return DatasetStore(spark, str(tmp_path / label))


def test_fill_is_idempotent_and_widening_adds_only_new_instants(spark, world, tmp_path):
    catalog, links, sources, defs = world
    store = fresh_store(spark, tmp_path, "s")
    first = bf.backfill(spark, store, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-03",
                        created_at=D(2030, 1, 1))
    assert first.count() == 6
    row = {(r["timestamp"], r["ticker"]): r for r in first.collect()}[(D(2024, 1, 2), "BBB")]
    assert (row["open"], row["high"], row["low"], row["close"], row["row_idx"]) == (13.0, 14.0, 12.5, 12.5, 1)
    again = bf.backfill(spark, store, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-03")
    assert again.count() == 0
    wider = bf.backfill(spark, store, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-05",
                        created_at=D(2031, 1, 1))
    assert {r[0] for r in wider.select("timestamp").distinct().collect()} == {D(2024, 1, 4), D(2024, 1, 5)}
    stored = store.read("bars", "1", list(BAR))
    assert stored.count() == 10
    assert stored.where(F.col("timestamp") <= F.lit(D(2024, 1, 3))).select("created_at").distinct().first()[0] \
        == D(2030, 1, 1)


def test_schema_violation_writes_nothing(spark, world, tmp_path):
    catalog, links, sources, defs = world
    store = fresh_store(spark, tmp_path, "bad")

    def broken(req):
        return req.instants.select("timestamp", F.lit("AAA").alias("ticker"), F.lit(1.0).alias("open"),
                                   F.lit(1.0).alias("high"), F.lit(1.0).alias("low"),
                                   F.lit(float("nan")).alias("close"))

    with pytest.raises(bf.SchemaViolation):
        bf.backfill(spark, store, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-03", builder=broken)
    assert store.read("bars", "1", list(BAR)).count() == 0


def test_empty_grid_and_range_before_start(spark, world, tmp_path):
    catalog, links, sources, defs = world
    store = fresh_store(spark, tmp_path, "e")
    with pytest.raises(bf.EmptyGrid):
        bf.backfill(spark, store, defs[("wk", "1")], [], sources, "2024-01-06", "2024-01-07")
    with pytest.raises(bf.RangeBeforeStart):
        bf.backfill(spark, store, defs[("bars", "1")], [], sources, "2023-12-01", "2023-12-31")


def test_dependency_gap_fails_the_build(spark, world, tmp_path):
    catalog, links, sources, defs = world
    store = fresh_store(spark, tmp_path, "g")
    bf.backfill(spark, store, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-02")
    with pytest.raises(bf.DependencyGap):
        bf.backfill(spark, store, defs[("close", "1")], [(defs[("bars", "1")], 0)], sources, "2024-01-01",
                    "2024-01-03")
    assert store.read("close", "1", [("ticker", "str"), ("close", "float")]).count() == 0


def test_chain_equals_direct_mean_and_preview_touches_nothing(spark, world, tmp_path):
    catalog, links, sources, defs = world
    store = fresh_store(spark, tmp_path, "c")
    out = bf.backfill_chain(spark, store, catalog, links, "mavg", "1", "2024-01-05", "2024-01-06", sources)
    got = {(r["timestamp"], r["ticker"]): r["average"] for r in out.collect()}
    # Closes are 9.5 + day (+1 for BBB); the 5-day mean at Jan 5 over Jan 1..5 is 9.5 + 3.
    assert got[(D(2024, 1, 5), "AAA")] == 12.5 and got[(D(2024, 1, 6), "BBB")] == 14.5
    assert store.read("bars", "1", list(BAR)).select("timestamp").distinct().count() == 6
    other = fresh_store(spark, tmp_path, "p")
    preview = bf.preview_build(spark, catalog, links, "mavg", "1", "2024-01-05", "2024-01-06", sources)
    assert {(r["timestamp"], r["ticker"]): r["average"] for r in preview.collect()} == got
    assert other.read("bars", "1", list(BAR)).count() == 0


def test_delete_reports_actual_bounds_and_keeps_the_rest(spark, world, tmp_path):
    catalog, links, sources, defs = world
    store = fresh_store(spark, tmp_path, "d")
    bf.backfill(spark, store, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-06", created_at=D(2030, 1, 1))
    report = bf.delete_range(spark, store, catalog, "bars", "1", "2024-01-02 06:00", "2024-01-04 12:00").first()
    assert (report["rows_deleted"], report["start"], report["end"]) == (4, D(2024, 1, 3), D(2024, 1, 4))
    left = store.read("bars", "1", list(BAR))
    assert sorted({r[0] for r in left.select("timestamp").collect()}) == [D(2024, 1, 1), D(2024, 1, 2),
                                                                         D(2024, 1, 5), D(2024, 1, 6)]
    assert left.select("created_at").distinct().collect()[0][0] == D(2030, 1, 1)
    with pytest.raises(NoRowsInRange):
        bf.delete_range(spark, store, catalog, "bars", "1", "2024-01-03", "2024-01-04")
    with pytest.raises(DatasetNotFound):
        bf.delete_range(spark, store, catalog, "nope", "1", "2024-01-01", "2024-01-02")
    refilled = bf.backfill(spark, store, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-06")
    assert {r[0] for r in refilled.select("timestamp").distinct().collect()} == {D(2024, 1, 3), D(2024, 1, 4)}


def test_emptied_period_reads_as_empty(spark, world, tmp_path):
    catalog, links, sources, defs = world
    store = fresh_store(spark, tmp_path, "m")
    bf.backfill(spark, store, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-06")
    report = bf.delete_range(spark, store, catalog, "bars", "1", "2024-01-01", "2024-01-31").first()
    assert report["rows_deleted"] == 12
    assert store.read("bars", "1", list(BAR)).count() == 0


def test_filling_in_pieces_equals_filling_at_once(spark, world, tmp_path):
    catalog, links, sources, defs = world
    whole, parts = fresh_store(spark, tmp_path, "w"), fresh_store(spark, tmp_path, "pc")
    bf.backfill(spark, whole, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-06")
    bf.backfill(spark, parts, defs[("bars", "1")], [], sources, "2024-01-04", "2024-01-06")
    bf.backfill(spark, parts, defs[("bars", "1")], [], sources, "2024-01-01", "2024-01-06")
    cols = ["timestamp", "row_idx", "ticker", "open", "high", "low", "close"]
    assert sorted(map(tuple, whole.read("bars", "1", list(BAR)).select(*cols).collect())) == \
        sorted(map(tuple, parts.read("bars", "1", list(BAR)).select(*cols).collect()))


def test_built_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def close(i):
        computed.add(1)
        return D(2024, 1, 1 + i % 5), f"T{i:03d}", float(i)

    built = spark.createDataFrame(spark.sparkContext.parallelize(range(200), 4).map(close), "timestamp timestamp_ntz, ticker string, close double")
    d = Definition("close", "1", "everyday", "1d", D(2024, 1, 1), "close.py", (("ticker", "str"), ("close", "float")))
    rows = bf.finished_rows(built, d).where("timestamp = '2024-01-02'").orderBy("row_idx").collect()
    assert [(r["row_idx"], r["ticker"]) for r in rows] == [(k, f"T{1 + 5 * k:03d}") for k in range(40)]
    assert computed.value == 200
