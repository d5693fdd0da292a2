"""Running totals, as-of instants, missing runs and range counts against plain Python, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir
from tidemark.functions import payloads as pl
from tidemark.operators.joins import asof_instants
from tidemark.operators.running import running
from tidemark.plans import gap_jobs, record_jobs
from tidemark.sources.tables import Tables

D = dt.datetime
DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("reduce,plain", [(F.sum, sum), (F.max, max), (F.min, min)])
def test_running_totals_cross_partition_borders(spark, reduce, plain):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), rng.randrange(40), rng.randrange(-5, 9)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, t int, v bigint").repartition(8)
    got = sorted((r.g, r.t, r.v, r.total) for r in running(df, ["g"], "t", {"total": "v"}, reduce).collect())
    assert got == sorted((g, t, v, plain(w for h, u, w in rows if h == g and u <= t)) for g, t, v in rows)


def test_as_of_reaches_back_over_any_gap(spark):
    stored = spark.createDataFrame([(D(2020, 1, 1),), (D(2020, 1, 1),), (D(2024, 1, 5),)], "timestamp timestamp_ntz")
    grid = spark.createDataFrame([(D(2019, 1, 1),), (D(2024, 1, 4),), (D(2024, 1, 5),), (D(2030, 1, 1),)], "timestamp timestamp_ntz")
    assert sorted(map(tuple, asof_instants(grid, stored).collect())) == [
        (D(2024, 1, 4), D(2020, 1, 1)), (D(2024, 1, 5), D(2024, 1, 5)), (D(2030, 1, 1), D(2024, 1, 5))]
    assert asof_instants(grid, stored.where("false")).count() == 0


def test_range_counts_equal_a_check_of_every_pair(spark):
    rng = random.Random(3)
    instants = [("d", "1", D(2024, 1, 1) + i * DAY) for i in range(40)]
    ranges = []
    for _ in range(60):
        lo = rng.randrange(-3, 40)
        ranges.append(("d", "1", rng.choice(["x", "y", "z", None]), D(2024, 1, 1) + lo * DAY, D(2024, 1, 1) + (lo + rng.randrange(-2, 6)) * DAY))
    got = gap_jobs.count_ranges(
        spark.createDataFrame(instants, "dataset_name string, dataset_version string, timestamp timestamp_ntz"),
        spark.createDataFrame(ranges, "dataset_name string, dataset_version string, caller string, start_ts timestamp_ntz, end_ts timestamp_ntz"))
    expected = []
    for name, version, t in instants:
        hit = [r[2] for r in ranges if r[3] <= t <= r[4]]
        if hit:
            expected.append((name, version, t, len(hit), len(set(hit) - {None})))
    assert sorted(map(tuple, got.collect())) == expected


def test_runs_expand_to_the_missing_instants(spark):
    grid = [("d", "1", D(2024, 1, d)) for d in (1, 2, 3, 4, 5, 8, 9, 10)]  # the weekend is no gap in the run
    have = [("d", "1", D(2024, 1, 3)), ("d", "1", D(2024, 1, 3)), ("d", "1", D(2024, 1, 6)), ("e", "1", D(2024, 1, 8))]
    schema = "dataset_name string, dataset_version string, timestamp timestamp_ntz"
    runs = gap_jobs.missing_runs(spark.createDataFrame(grid, schema), spark.createDataFrame(have, schema))
    assert sorted((r.range_start.day, r.range_end.day, r.instants) for r in runs.collect()) == [(1, 2, 2), (4, 10, 5)]


def test_cleaning_keeps_the_rest_and_a_second_time_removes_nothing(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    side = t.dataset_catalog, t.market_closures, t.custom_sessions
    removed = record_jobs.clean_records(t.series_rows, *side, str(tmp_path / "once"))
    kept = spark.read.parquet(str(tmp_path / "once" / "records"))
    assert {r.reason for r in removed.select("reason").distinct().collect()} >= {"closed", "bad_payload", "copy"}
    both = kept.unionByName(removed.drop("reason"))
    assert both.exceptAll(t.series_rows).isEmpty() and t.series_rows.exceptAll(both).isEmpty()
    assert record_jobs.clean_records(kept, *side, str(tmp_path / "twice")).isEmpty()


@pytest.mark.parametrize("text", ['{"a":1},"end":5}', '{"a":1},"end":0} junk', '{"a":1},"\\u0065nd" : 5}', '{"a":1}]', '{"a":1},{"b":2}'])
def test_more_than_one_value_is_not_json(spark, text):
    df = spark.createDataFrame([(text,), ('{"end":5}',)], "data string")
    assert [r.payload is None for r in pl.with_parsed(df).select(F.to_json("payload").alias("payload")).collect()] == [True, False]
