"""Edge cases of the jobs: round trips, repeated appends, empty pages and scans, unknown calendars."""

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import data_dir
from tidemark.functions import payloads as pl
from tidemark.plans import backfill as bf
from tidemark.plans import calendar_jobs, read_jobs, record_jobs
from tidemark.plans.build_jobs import sources_of
from tidemark.sources.dataset_store import DatasetStore
from tidemark.sources.tables import Tables

PRICES = ["open", "high", "low", "close"]


def test_exported_records_read_back_to_the_bars(spark, tmp_path):
    folder = data_dir("odd")
    records = record_jobs.export_stored_records(spark, folder, str(tmp_path / "export"))
    schema = "ticker string, open double, high double, low double, close double"
    back = records.select("dataset_name", "dataset_version", "timestamp", "created_at", "row_idx",
                          F.from_json("data", schema).alias("p")).select("*", "p.*").drop("p")
    bars = Tables(spark, folder).daily_bars
    finite = bars.where(~F.isnan("open") & ~F.isnan("high") & ~F.isnan("low") & ~F.isnan("close"))
    cols = ["dataset_name", "dataset_version", "timestamp", "created_at", "row_idx", "ticker", *PRICES]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, finite.select(*cols).collect()))
    rejects = spark.read.parquet(str(tmp_path / "export" / "rejects"))
    assert rejects.count() == bars.count() - finite.count()


def test_decoded_payloads_survive_a_json_round_trip(spark):
    rows = record_jobs.json_payload(spark, data_dir("odd"))
    cols = ["val1", "val2", "val3", "val4", "val5"]
    again = rows.select("id", pl.encode_payload(cols).alias("data")).withColumn("payload", pl.parse_payload("data"))
    decoded = pl.decode_fields(again, [("val1", "int"), ("val2", "float"), ("val3", "str"), ("val4", "bool"),
                                       ("val5", "float")])
    assert sorted(map(tuple, decoded.select("id", *cols).collect())) == sorted(map(tuple, rows.select("id", *cols).collect()))


def test_appending_twice_doubles_and_empty_input_writes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    path = str(tmp_path / "typed")
    once = record_jobs.append_rows(spark, folder, path).count()
    twice = record_jobs.append_rows(spark, folder, path).count()
    assert twice == 2 * once
    empty = record_jobs.close_rows(Tables(spark, folder).series_rows, Tables(spark, folder).dataset_catalog,
                                   "eq-close", "9.9.9")
    assert record_jobs.append_typed(empty, str(tmp_path / "none")) == 0
    assert not (tmp_path / "none").exists()


def test_page_past_the_end_is_empty(spark):
    assert read_jobs.latest_page(spark, data_dir("sf0.001"), page=10_000).count() == 0


def test_scans_of_nothing_keep_their_columns(spark):
    folder = data_dir("sf0.001")
    never = read_jobs.scan_range(spark, folder, name="never-written", version="1.0.0")
    inverted = read_jobs.scan_range(spark, folder, start="2024-03-01", end="2024-02-01")
    listed = read_jobs.scan_timestamps(spark, folder, instants=[])
    for df in (never, inverted, listed):
        assert df.count() == 0
        assert df.columns == read_jobs.BAR_COLUMNS


def test_unknown_user_calendar_keeps_nothing(spark):
    assert calendar_jobs.filter_custom_calendar(spark, data_dir("sf0.001"), calendar="no-such").count() == 0


def test_read_without_building_writes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    store = DatasetStore(spark, str(tmp_path / "store"))
    d = bf.load_definitions(t.dataset_catalog)[("eq-daily-ohlc", "0.2.0")]
    rows, coverage = bf.read_through(spark, store, d, "2024-01-01", "2024-01-31", sources_of(t), build_data=False)
    assert rows.count() == 0
    c = coverage.first()
    assert (c["returned_timestamps"], c["partial"]) == (0, True) and c["total_timestamps"] == 23
    assert not (tmp_path / "store").exists()
    rows, coverage = bf.read_through(spark, store, d, "2024-01-01", "2024-01-31", sources_of(t))
    assert rows.count() > 0 and coverage.first()["partial"] is False
    assert rows.agg(F.min("timestamp")).first()[0] >= dt.datetime(2024, 1, 8)


def test_vendor_close_rerun_adds_nothing_and_quarantines(spark, tmp_path):
    from tidemark.plans import build_jobs
    folder = data_dir("sf0.01")
    root = str(tmp_path / "store")
    first = build_jobs.ingest_daily_close(spark, folder, store_root=root).count()
    again = build_jobs.ingest_daily_close(spark, folder, store_root=root).count()
    assert first > 0 and again == 0
    quarantine = spark.read.parquet(f"{root}/_quarantine/vendor-close/0.1.0")
    assert quarantine.count() > 0 and set(quarantine.columns) == {"timestamp", "ticker", "reply_id"}


def test_import_writes_typed_tables_and_quarantine(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "import")
    classified = record_jobs.import_stored_records(spark, folder, out)
    typed = spark.read.parquet(f"{out}/typed/sig-mixed/2.0.0")
    decoded = record_jobs.json_payload(spark, folder)
    cols = ["id", "timestamp", "val1", "val2", "val3", "val4", "val5"]
    assert sorted(map(tuple, typed.select(*cols).collect())) == sorted(map(tuple, decoded.select(*cols).collect()))
    assert "created_at" in typed.columns
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == classified.where(F.col("error").isNotNull()).count()
