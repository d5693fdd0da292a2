"""What was known when, deletes applied again, and prints set aside, on rows made up for the tests."""

import datetime as dt

import pytest

from tidemark.plans.history_jobs import deleted_instants, known_rows
from tidemark.plans.quality_jobs import split_bad_prints
from tidemark.plans.window_jobs import price_quantiles
from tidemark.session import fresh_path


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def test_later_writes_change_nothing_before_them(spark):
    rows = [(1, at(1), at(1, 5), "A", 1.0), (2, at(2), at(4), "A", 2.0), (3, at(1), at(5), "A", 9.0), (4, at(2), at(5, 1), "A", 3.0), (5, at(3), at(9), "A", 4.0)]
    table = spark.createDataFrame(rows, "id bigint, timestamp timestamp_ntz, created_at timestamp_ntz, ticker string, close double")

    def closes(df):
        return {r.timestamp.day: (r.known.timestamp.day, r.known.close) for r in known_rows(df, "ticker", ["close"], "2024-03-01", "2024-03-08").collect()}

    # Nothing is known on the 1st; the correction written on the 5th counts from the 6th on.
    assert closes(table) == {2: (1, 1.0), 3: (1, 1.0), 4: (2, 2.0), 5: (2, 2.0), 6: (2, 3.0), 7: (2, 3.0), 8: (2, 3.0)}
    early = closes(table.where("created_at <= '2024-03-04'"))
    assert all(early[day] == closes(table)[day] for day in (2, 3, 4))


def test_a_row_goes_with_the_first_delete_that_finds_it(spark):
    key = "dataset_name string, dataset_version string"
    log = spark.createDataFrame([(7, "a", "1", at(1), at(3), at(10)), (3, "a", "1", at(2), at(9), at(11)), (9, "a", "1", at(5), at(2), at(12))],
                                f"request_id bigint, {key}, start_ts timestamp_ntz, end_ts timestamp_ntz, received_at timestamp_ntz")
    rows = spark.createDataFrame([("a", "1", at(2), at(2)), ("a", "1", at(2), at(2)), ("a", "1", at(3), at(10, 5)), ("a", "1", at(4), at(11, 5)),
                                  ("b", "1", at(2), at(2))], f"{key}, timestamp timestamp_ntz, created_at timestamp_ntz")
    found = sorted((r.request, r.timestamp.day, r["rows"]) for r in deleted_instants(log, rows).collect())
    assert found == [(3, 3, 1), (7, 2, 2)]


def test_every_print_is_in_one_of_both_tables_once(spark):
    prices = [10.0, 11.0, 12.0, 10.5, 36.1, 3.4, None, float("nan"), float("inf"), 10.0]
    rows = [(i, at(1 + i % 3, 9), "A", p) for i, p in enumerate(prices)]
    feed = spark.createDataFrame(rows + rows[:5], "tick_id bigint, ts timestamp_ntz, ticker string, price double")
    clean = fresh_path(spark, "clean")
    bad = split_bad_prints(feed, 3.0, clean, fresh_path(spark, "aside"))
    kept = spark.read.parquet(clean)
    assert kept.columns == feed.columns and sorted(r.tick_id for r in bad.collect()) == [4, 5]
    assert sorted(r.tick_id for r in kept.collect()) == [0, 1, 2, 3, 6, 7, 8, 9]
    nothing = split_bad_prints(feed.where("price is null"), 3.0, fresh_path(spark, "clean"), fresh_path(spark, "aside"))
    assert nothing.count() == 0


def test_prices_are_dealt_over_more_tasks_as_the_feed_grows(spark, monkeypatch):
    monkeypatch.setattr("tidemark.session.ROWS_PER_TASK", 100)
    # Made-up prints: 2,000 of one ticker on one day.
    feed = spark.range(2000).selectExpr("id AS tick_id", "timestamp_ntz'2024-01-02 10:00:00' AS ts", "'AAA' AS ticker", "double(id % 200) AS price")
    found = price_quantiles(feed, "5d", (5, 50, 95), "2024-01-02", "2024-01-02")
    plan = found._jdf.queryExecution().toString()
    assert plan.count(", 20), REPARTITION_BY_NUM") == 2
    assert [(r.prices, r.p05, r.p50, r.p95) for r in found.collect()] == [(2000, 9.0, 99.0, 189.0)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_copies_are_looked_for_in_more_tasks_as_the_feed_grows(spark, monkeypatch, broadcast):
    monkeypatch.setattr("tidemark.session.ROWS_PER_TASK", 100)
    if not broadcast:
        monkeypatch.setattr("tidemark.plans.quality_jobs.bounded_broadcast", lambda rows: rows)
    # Made-up prints of 20 tickers, each delivered twice; every hundredth price is far off.
    once = spark.range(1000).selectExpr("id AS tick_id", "timestamp_ntz'2024-01-02 10:00:00' AS ts", "concat('T', id % 20) AS ticker",
                                        "if(id % 100 = 7, 99.0D, 10.0D) AS price")
    clean = fresh_path(spark, "clean")
    bad = split_bad_prints(once.unionByName(once), 3.0, clean, fresh_path(spark, "aside"))
    assert sorted(r.tick_id for r in bad.collect()) == list(range(7, 1000, 100))
    sizes = [r["count"] for r in spark.read.parquet(clean).groupBy("_metadata.file_name").count().collect()]
    assert sum(sizes) == 990 and len(sizes) == 20 and max(sizes) < 200
