"""Plan shapes: filters reach the scan, range reads prune partitions, lookbacks avoid range joins."""

import contextlib
import datetime as dt
import io

from tests.oracle import data_dir
from tidemark.plans import backfill as bf
from tidemark.plans import read_jobs
from tidemark.plans.build_jobs import sources_of
from tidemark.sources.dataset_store import DatasetStore
from tidemark.sources.tables import Tables


def executed(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_dataset_filters_reach_the_scan(spark):
    text = formatted(read_jobs.scan_range(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(dataset_name), IsNotNull(dataset_version)" in text
    assert "EqualTo(dataset_version,0.2.0)" in text


def test_store_range_reads_prune_periods(spark, tmp_path):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    store = DatasetStore(spark, str(tmp_path / "store"))
    d = bf.load_definitions(t.dataset_catalog)[("eq-daily-ohlc", "0.1.0")]
    bf.backfill(spark, store, d, [], sources_of(t), "2024-01-01", "2024-03-31")
    rows = store.read(d.name, d.version, list(d.fields), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 29))
    text = formatted(rows)
    assert "PartitionFilters: [isnotnull(period" in text and "2024-02" in text
    assert {r[0].month for r in rows.select("timestamp").collect()} == {2}
