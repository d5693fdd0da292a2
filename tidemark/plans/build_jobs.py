"""Build jobs that start from an empty store: vendor closes, minute bars, dry-run previews,
and the comparison of vendor closes with closes derived from ticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions import timefns as tf
from tidemark.plans import backfill as bf
from tidemark.plans.builders import Sources
from tidemark.session import configure, fresh_path
from tidemark.sources import ticks as tk
from tidemark.sources import vendor
from tidemark.sources.dataset_store import DatasetStore
from tidemark.sources.tables import Tables

def sources_of(t: Tables) -> Sources:
    """The raw inputs of a folder: ticks, vendor replies, closures and user sessions."""
    return Sources(ticks=t.trade_ticks, vendor_replies=t.vendor_replies, closures=t.market_closures,
                   sessions=t.custom_sessions)


def ingest_daily_close(spark: SparkSession, folder: str, start="2024-01-02", end="2024-06-30",
                       store_root: str | None = None, name: str = "vendor-close",
                       version: str = "0.1.0") -> DataFrame:
    """Fill the vendor-close dataset: per exchange session and ticker, the close of the vendor's reply.

    Sessions already stored are skipped; pairs whose chosen reply has no
    usable close are written to ``<store_root>/_quarantine/<name>/<version>``.
    """
    configure(spark)
    t = Tables(spark, folder)
    store = DatasetStore(spark, store_root or fresh_path(spark, "store"))
    d = bf.load_definitions(t.dataset_catalog)[(name, version)]
    rows = bf.backfill(spark, store, d, [], sources_of(t), start, end,
                       quarantine_path=f"{store.root}/_quarantine/{name}/{version}")
    return rows.select("timestamp", "ticker", "close")


def vendor_close_quarantine(spark: SparkSession, folder: str, start="2024-01-02", end="2024-06-30",
                            store_root: str | None = None) -> DataFrame:
    """The session and ticker pairs that the vendor-close fill set aside: their chosen reply has no usable close."""
    root = store_root or fresh_path(spark, "store")
    ingest_daily_close(spark, folder, start, end, root)
    aside = spark.read.parquet(f"{root}/_quarantine/vendor-close/0.1.0")
    return aside.select(F.col("timestamp").cast("date").alias("session_date"), "ticker", "reply_id")


def auction_bars_backfill(spark: SparkSession, folder: str, start="2024-01-02", end="2024-06-30",
                          store_root: str | None = None) -> DataFrame:
    """Fill the auction sessions from minute bars, which are filled and stored first; returns the appended rows.

    A session whose window holds no bar stays missing and is listed in
    ``<store_root>/_gaps/auction-bars/0.1.0``.
    """
    configure(spark)
    root = store_root or fresh_path(spark, "store")
    t = Tables(spark, folder)
    defs, store = bf.load_definitions(t.dataset_catalog), DatasetStore(spark, root)
    d = defs[("auction-bars", "0.1.0")]
    deps = [(defs[(n, v)], off) for n, v, off in bf.dependency_links(t.dataset_links, d.name, d.version)]
    for minute, offset in deps:
        since = max(tf.to_datetime(start) - dt.timedelta(seconds=offset), minute.start_date)
        bf.backfill(spark, store, minute, [], sources_of(t), since, end)
    rows = bf.backfill(spark, store, d, deps, sources_of(t), start, end, gap_path=f"{root}/_gaps/{d.name}/{d.version}")
    return rows.select("timestamp", "ticker", "price", "volume")


def backfill_minute_bars(spark: SparkSession, folder: str, start="2024-01-01 00:00", end="2024-06-30 00:00",
                         store_root: str | None = None, name: str = "tick-minute",
                         version: str = "0.1.0") -> DataFrame:
    """Fill one-minute OHLCV bars per ticker from the tick feed; returns the appended bars."""
    configure(spark)
    t = Tables(spark, folder)
    store = DatasetStore(spark, store_root or fresh_path(spark, "store"))
    d = bf.load_definitions(t.dataset_catalog)[(name, version)]
    rows = bf.backfill(spark, store, d, [], sources_of(t), start, end)
    return rows.select("timestamp", "ticker", "open", "high", "low", "close", "volume")


def bars_at_all_steps(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Minute, hour and day bars of every ticker from one reading of the ticks; ``step`` names the level.

    Each level is stored as ``<store_root>/bars-<step>`` and made from the one below, so that the levels always agree.
    """
    configure(spark)
    root = store_root or fresh_path(spark, "bars")
    ticks = Tables(spark, folder).trade_ticks.where(F.abs("price") < float("inf"))
    level, out = tk.minute_bars_from_ticks(ticks), []
    for step in ("1m", "1h", "1d"):
        if out:
            at = tf.floor_to_step("timestamp", tf.step_seconds(step))
            level = level.groupBy(at.alias("_at"), "ticker").agg(
                F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                F.max_by("close", "timestamp").alias("close"), F.sum("volume").alias("volume")).withColumnRenamed("_at", "timestamp")
        level.write.mode("errorifexists").parquet(f"{root}/bars-{step}")
        level = spark.read.schema(level.schema).parquet(f"{root}/bars-{step}")
        out.append(level.select(F.lit(step).alias("step"), "timestamp", "ticker", "open", "high", "low", "close", "volume"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def preview_build(spark: SparkSession, folder: str, name: str = "eq-mavg", version: str = "0.1.0",
                  start="2024-01-08", end="2024-06-30") -> DataFrame:
    """Dry run of a dataset's chain from empty: recomputed from the ticks, nothing stored is read or written.

    A needed input instant with no row fails the whole preview with
    :class:`~tidemark.plans.backfill.DependencyGap`.
    """
    configure(spark)
    t = Tables(spark, folder)
    d = bf.load_definitions(t.dataset_catalog)[(name, version)]
    rows = bf.preview_build(spark, t.dataset_catalog, t.dataset_links, name, version, start, end, sources_of(t))
    return rows.select("timestamp", *d.field_names)


def vendor_bar_reconciliation(spark: SparkSession, folder: str, start="2024-01-02",
                              end="2024-06-30") -> DataFrame:
    """Vendor close against the close derived from ticks, per session and ticker.

    The vendor side is the close of the chosen reply per exchange session, as
    the vendor-close build reads it, without writing anything.  The tick side
    is the last priced print of each day, aggregated with ``max_by`` (partial
    aggregation, so a hot ticker is combined map-side).
    """
    configure(spark)
    t = Tables(spark, folder)
    d = bf.load_definitions(t.dataset_catalog)[("vendor-close", "0.1.0")]
    lo = max(tf.to_datetime(start), d.start_date)
    grid = cal.calendar_grid(spark, d.calendar, d.granularity, lo, end, t.market_closures, t.custom_sessions)
    vendor_rows, _quarantine = vendor.vendor_closes(
        t.vendor_replies, grid.select(F.col("timestamp").cast("date").alias("date")))
    ticks = t.trade_ticks
    tick_close = tk.daily_close_from_ticks(ticks.where(F.col("ts") >= tf.ts_lit(start))).withColumnRenamed(
        "close", "tick_close")
    both = vendor_rows.withColumnRenamed("close", "vendor_close").join(tick_close, ["timestamp", "ticker"])
    diff = F.col("vendor_close") - F.col("tick_close")
    return both.select("timestamp", "ticker", "vendor_close", "tick_close", diff.alias("diff"),
                       (diff / F.col("tick_close")).alias("rel_diff"))


# DuckDB statements of the same results, used as tests of the Spark plans.

BARS_AT_ALL_STEPS_SQL = """
WITH t AS (SELECT DISTINCT ON (tick_id) * FROM trade_ticks WHERE isfinite(price)),
s AS (SELECT '1m' AS step, date_trunc('minute', ts) AS t0, * FROM t UNION ALL SELECT '1h', date_trunc('hour', ts), * FROM t
      UNION ALL SELECT '1d', CAST(date_trunc('day', ts) AS TIMESTAMP), * FROM t)
SELECT step, t0 AS "timestamp", ticker, arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, tick_id)) AS close, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume
FROM s GROUP BY 1, 2, 3
"""

INGEST_DAILY_CLOSE_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS d),
s AS (SELECT d FROM d WHERE dayofweek(d) NOT IN (0, 6)
        AND d NOT IN (SELECT closed_date FROM market_closures WHERE calendar = 'nyse-daily')),
c AS (SELECT session_date, ticker, arg_max(body, (fetched_at, reply_id)) AS body FROM vendor_replies
      WHERE status = 200 GROUP BY 1, 2),
f AS (SELECT session_date, ticker, json_extract(body, '$[0]') AS rec FROM c
      WHERE json_array_length(body) > 0),
v AS (SELECT session_date, ticker,
        CASE json_type(rec, '$.close')
          WHEN 'DOUBLE' THEN CAST(json_extract(rec, '$.close') AS DOUBLE)
          WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.close') AS DOUBLE)
          WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.close') AS DOUBLE)
          WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(rec, '$.close')),
                                        '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                                   THEN TRY_CAST(trim(json_extract_string(rec, '$.close')) AS DOUBLE) END
        END AS close FROM f)
SELECT CAST(session_date AS TIMESTAMP) AS "timestamp", ticker, close FROM v
WHERE close IS NOT NULL AND session_date IN (SELECT d FROM s)
"""

VENDOR_BAR_RECONCILIATION_SQL = INGEST_DAILY_CLOSE_SQL.replace(
    'SELECT CAST(session_date AS TIMESTAMP) AS "timestamp", ticker, close FROM v\nWHERE',
    """, k AS (SELECT CAST(CAST(ts AS DATE) AS TIMESTAMP) AS t, ticker, arg_max(price, (ts, tick_id)) AS tick_close
      FROM trade_ticks WHERE price IS NOT NULL GROUP BY 1, 2),
vc AS (SELECT CAST(session_date AS TIMESTAMP) AS t, ticker, close AS vendor_close FROM v WHERE""") + """)
SELECT vc.t AS "timestamp", vc.ticker, vendor_close, tick_close, vendor_close - tick_close AS diff,
       (vendor_close - tick_close) / tick_close AS rel_diff
FROM vc JOIN k ON vc.t = k.t AND vc.ticker = k.ticker
"""

BACKFILL_MINUTE_BARS_SQL = """
WITH k AS (SELECT DISTINCT tick_id, ts, ticker, price, size FROM trade_ticks WHERE price IS NOT NULL
           AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-06-30 00:01:00')
SELECT date_trunc('minute', ts) AS "timestamp", ticker, arg_min(price, (ts, tick_id)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (ts, tick_id)) AS close, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume
FROM k GROUP BY 1, 2
"""

PREVIEW_BUILD_SQL = """
WITH c AS (SELECT CAST(CAST(ts AS DATE) AS TIMESTAMP) AS d, ticker, arg_max(price, (ts, tick_id)) AS close
           FROM trade_ticks WHERE price IS NOT NULL AND ts >= TIMESTAMP '2024-01-04' GROUP BY 1, 2),
g AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS t),
need AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-04', TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS d),
gap AS (SELECT d FROM need WHERE d NOT IN (SELECT d FROM c))
SELECT g.t AS "timestamp", c.ticker,
       CAST((2 * sum(CAST(round(c.close * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000)
            AS DOUBLE) / 100 AS average
FROM g JOIN c ON c.d BETWEEN g.t - INTERVAL 4 DAY AND g.t AND c.d <= TIMESTAMP '2024-06-30'
WHERE NOT EXISTS (SELECT 1 FROM gap)
GROUP BY 1, 2
"""
