"""Read jobs over stored rows: range and instant scans, nested and flat shapes,
ordering, paging, stored instants, coverage and summaries.

Every scan filters on dataset identity and time first; both reach the Parquet
reader as pushed filters, and only the columns a job returns are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions import timefns as tf
from tidemark.operators import shapes, summaries
from tidemark.session import configure
from tidemark.sources import stored
from tidemark.sources.tables import Tables

BAR_COLUMNS = ["timestamp", "row_idx", "ticker", "open", "high", "low", "close", "created_at"]


def _bars(spark: SparkSession, folder: str, version: str, name: str = stored.DAILY_BARS) -> DataFrame:
    configure(spark)
    return stored.of_version(Tables(spark, folder).daily_bars, name, version)


def scan_range(spark: SparkSession, folder: str, name: str = stored.DAILY_BARS, version: str = "0.2.0",
               start="2024-02-01 00:00", end="2024-02-29 00:00") -> DataFrame:
    """Stored rows of one dataset version with ``start <= timestamp <= end``, with no calendar check."""
    return stored.scan_range(_bars(spark, folder, version, name), name, version, start, end).select(*BAR_COLUMNS)


def default_instants() -> list[dt.datetime]:
    """Every Monday midnight of the first half of 2024, one midday instant, and one Monday listed twice."""
    mondays = [dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * k) for k in range(26)]
    return mondays + [dt.datetime(2024, 3, 30, 12, 0), dt.datetime(2024, 1, 8)]


def scan_timestamps(spark: SparkSession, folder: str, name: str = stored.DAILY_BARS, version: str = "0.1.0",
                    instants=None) -> DataFrame:
    """Stored rows of one dataset version at exactly the listed instants; repeats in the list add nothing."""
    instants = default_instants() if instants is None else instants
    rows = _bars(spark, folder, version, name)
    return stored.scan_timestamps(spark, rows, name, version, instants).select(*BAR_COLUMNS)


def nest_by_timestamp(spark: SparkSession, folder: str, version: str = "0.1.0",
                      start="2024-01-01", end="2024-06-30") -> DataFrame:
    """One row per stored instant holding its cross-section ordered by ``row_idx``, then ``created_at``."""
    rows = stored.scan_range(_bars(spark, folder, version), stored.DAILY_BARS, version, start, end)
    return shapes.nest_by_timestamp(rows)


def flatten_rows(spark: SparkSession, folder: str, version: str = "0.1.0",
                 start="2024-01-01", end="2024-06-30") -> DataFrame:
    """The nested cross-sections flattened back to one row per element with its position."""
    return shapes.flatten_rows(nest_by_timestamp(spark, folder, version, start, end))


def sort_chronological(spark: SparkSession, folder: str, version: str = "0.1.0") -> DataFrame:
    """All rows of a version in time order with an explicit 0-based ``position``."""
    rows = _bars(spark, folder, version).select("timestamp", "row_idx", "ticker", "close", "created_at")
    return (shapes.with_position(rows, ["row_idx", "created_at", "ticker", "close"])
            .select("position", "timestamp", "row_idx", "ticker", "close", "created_at"))


def latest_page(spark: SparkSession, folder: str, version: str = "0.1.0", page: int = 1) -> DataFrame:
    """One page of the newest stored instants, 50 to a page, each cross-section whole."""
    rows = _bars(spark, folder, version).select("timestamp", "row_idx", "ticker", "close")
    return shapes.newest_page(rows, page).select("rank", "timestamp", "row_idx", "ticker", "close")


def project_close(spark: SparkSession, folder: str, version: str = "0.1.0") -> DataFrame:
    """Ticker and close of every stored bar row of one version, as stored."""
    return _bars(spark, folder, version).select("timestamp", "row_idx", "ticker", "close")


def first_row_close(spark: SparkSession, folder: str, version: str = "0.1.0") -> DataFrame:
    """Per stored instant, ticker and close of the first row of the cross-section."""
    return shapes.first_row(_bars(spark, folder, version), ["ticker", "close"])


def existing_timestamps(spark: SparkSession, folder: str, start="2024-01-01 00:00",
                        end="2024-06-30 00:00") -> DataFrame:
    """Distinct stored instants per dataset version in a range, from both stored tables."""
    configure(spark)
    t = Tables(spark, folder)
    return summaries.existing_timestamps(stored.all_stored_instants(t.daily_bars, t.series_rows), start, end)


def coverage(spark: SparkSession, folder: str, version: str = "0.2.0", start="2024-01-01",
             end="2024-06-30") -> DataFrame:
    """Expected and returned instant counts of a read without building, and the partial flag.

    The expected count is the calendar grid from the first open instant at or
    after ``start``, not clamped to the start date.
    """
    configure(spark)
    t = Tables(spark, folder)
    d = stored.definition(t.dataset_catalog, stored.DAILY_BARS, version)
    grid = cal.calendar_grid(spark, d["calendar"], d["granularity"], start, end,
                             t.market_closures, t.custom_sessions)
    rows = stored.scan_range(t.daily_bars, stored.DAILY_BARS, version, start, end)
    return summaries.coverage_counts(grid, rows)


def declared_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("name").alias("dataset_name"), F.col("version").alias("dataset_version"))


def range_summary(spark: SparkSession, folder: str, start="2024-03-04 00:00",
                  end="2024-03-10 00:00") -> DataFrame:
    """Row count and first and last instant in a range of every dataset declared or stored."""
    configure(spark)
    t = Tables(spark, folder)
    return summaries.range_summary(stored.all_stored_instants(t.daily_bars, t.series_rows),
                                   declared_keys(t.dataset_catalog), start, end)


def dataset_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared dataset version with whether any row is stored, in listing order."""
    configure(spark)
    t = Tables(spark, folder)
    return summaries.dataset_presence(declared_keys(t.dataset_catalog),
                                      stored.all_stored_instants(t.daily_bars, t.series_rows))


def catalog_coverage(spark: SparkSession, folder: str, start="2024-01-01 00:00",
                     end="2024-06-30 00:00") -> DataFrame:
    """Expected and stored instant counts of every declared dataset over a range."""
    configure(spark)
    t = Tables(spark, folder)
    grids = summaries.catalog_grids(spark, t.dataset_catalog, start, end, t.market_closures,
                                    t.custom_sessions, clamp_to_start_date=False)
    return summaries.catalog_coverage(grids, stored.stored_instants(t.daily_bars, t.series_rows),
                                      declared_keys(t.dataset_catalog), start, end)


def missing_timestamps(spark: SparkSession, folder: str, start="2024-01-01 00:00",
                       end="2024-06-30 00:00") -> DataFrame:
    """For each declared dataset, grid instants in a range (from its start date) with no stored row."""
    configure(spark)
    t = Tables(spark, folder)
    grids = summaries.catalog_grids(spark, t.dataset_catalog, start, end, t.market_closures,
                                    t.custom_sessions, clamp_to_start_date=True)
    return summaries.missing_timestamps(grids, stored.stored_instants(t.daily_bars, t.series_rows))


# DuckDB statements of the same results, used as tests of the Spark plans.

_V = "dataset_name = 'eq-daily-ohlc' AND dataset_version = '{v}'"

SCAN_RANGE_SQL = f"""
SELECT "timestamp", row_idx, ticker, open, high, low, close, created_at FROM daily_bars
WHERE {_V.format(v='0.2.0')} AND "timestamp" BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-02-29'
"""

SCAN_TIMESTAMPS_SQL = f"""
SELECT "timestamp", row_idx, ticker, open, high, low, close, created_at FROM daily_bars
WHERE {_V.format(v='0.1.0')} AND ("timestamp" IN (SELECT unnest(generate_series(TIMESTAMP '2024-01-01',
      TIMESTAMP '2024-06-24', INTERVAL 7 DAY))) OR "timestamp" = TIMESTAMP '2024-03-30 12:00:00')
"""

NEST_BY_TIMESTAMP_SQL = f"""
SELECT "timestamp", list({{'row_idx': row_idx, 'ticker': ticker, 'open': open, 'high': high, 'low': low,
       'close': close}} ORDER BY row_idx, created_at, ticker, open, high, low, close) AS data
FROM daily_bars WHERE {_V.format(v='0.1.0')}
  AND "timestamp" BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
GROUP BY 1
"""

FLATTEN_ROWS_SQL = f"""
SELECT "timestamp", CAST(row_number() OVER (PARTITION BY "timestamp"
         ORDER BY row_idx, created_at, ticker, open, high, low, close) - 1 AS INTEGER) AS pos,
       row_idx, ticker, open, high, low, close
FROM daily_bars WHERE {_V.format(v='0.1.0')}
  AND "timestamp" BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
"""

SORT_CHRONOLOGICAL_SQL = f"""
SELECT row_number() OVER (ORDER BY "timestamp", row_idx, created_at, ticker, close) - 1 AS position,
       "timestamp", row_idx, ticker, close, created_at
FROM daily_bars WHERE {_V.format(v='0.1.0')}
"""

LATEST_PAGE_SQL = f"""
WITH r AS (SELECT "timestamp", CAST(row_number() OVER (ORDER BY "timestamp" DESC) AS INTEGER) AS rank
           FROM (SELECT DISTINCT "timestamp" FROM daily_bars WHERE {_V.format(v='0.1.0')}))
SELECT r.rank, b."timestamp", b.row_idx, b.ticker, b.close
FROM daily_bars b JOIN r USING ("timestamp")
WHERE b.dataset_name = 'eq-daily-ohlc' AND b.dataset_version = '0.1.0' AND r.rank BETWEEN 51 AND 100
"""

PROJECT_CLOSE_SQL = f"""
SELECT "timestamp", row_idx, ticker, close FROM daily_bars WHERE {_V.format(v='0.1.0')}
"""

FIRST_ROW_CLOSE_SQL = f"""
SELECT "timestamp", arg_min(ticker, (row_idx, created_at)) AS ticker, arg_min(close, (row_idx, created_at)) AS close
FROM daily_bars WHERE {_V.format(v='0.1.0')} GROUP BY 1
"""

EXISTING_TIMESTAMPS_SQL = """
SELECT DISTINCT dataset_name, dataset_version, "timestamp" FROM (
  SELECT dataset_name, dataset_version, "timestamp" FROM daily_bars
  UNION ALL SELECT dataset_name, dataset_version, "timestamp" FROM series_rows)
WHERE "timestamp" BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
"""

COVERAGE_SQL = f"""
WITH g AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS t),
tot AS (SELECT count(*) AS total_timestamps FROM g WHERE dayofweek(t) NOT IN (0, 6)),
ret AS (SELECT count(DISTINCT "timestamp") AS returned_timestamps FROM daily_bars
        WHERE {_V.format(v='0.2.0')} AND "timestamp" BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30')
SELECT total_timestamps, returned_timestamps, returned_timestamps < total_timestamps AS partial FROM tot, ret
"""

_STORED_ALL = """
s AS (SELECT dataset_name, dataset_version, "timestamp" FROM daily_bars
      UNION ALL SELECT dataset_name, dataset_version, "timestamp" FROM series_rows)
"""

RANGE_SUMMARY_SQL = "WITH" + _STORED_ALL + """,
k AS (SELECT name AS dataset_name, version AS dataset_version FROM dataset_catalog
      UNION SELECT dataset_name, dataset_version FROM s),
a AS (SELECT dataset_name, dataset_version, count(*) AS n, min("timestamp") AS lo, max("timestamp") AS hi FROM s
      WHERE "timestamp" BETWEEN TIMESTAMP '2024-03-04' AND TIMESTAMP '2024-03-10' GROUP BY 1, 2)
SELECT k.dataset_name, k.dataset_version, coalesce(a.n, 0) AS rows, a.lo AS first_ts, a.hi AS last_ts
FROM k LEFT JOIN a USING (dataset_name, dataset_version)
"""

DATASET_PRESENCE_SQL = "WITH" + _STORED_ALL + """,
c AS (SELECT DISTINCT name, version FROM dataset_catalog)
SELECT name, version, EXISTS (SELECT 1 FROM s WHERE s.dataset_name = c.name AND s.dataset_version = c.version) AS has_data,
       CAST(row_number() OVER (ORDER BY CAST(name AS BLOB), CAST(version AS BLOB)) - 1 AS INTEGER) AS position
FROM c
"""


def catalog_grid_sql(clamp_to_start_date: bool, start: str = "2024-01-01", end: str = "2024-06-30") -> str:
    """DuckDB statement of every declared dataset's grid as a view ``g(name, version, t)``."""
    lo = (f"greatest(TIMESTAMP '{start}', CAST(start_date AS TIMESTAMP))" if clamp_to_start_date
          else f"TIMESTAMP '{start}'")
    return f"""
c AS (SELECT DISTINCT name, version, calendar, granularity, start_date FROM dataset_catalog),
p AS (SELECT *, {lo} AS lo, TIMESTAMP '{end}' AS hi,
        CASE granularity WHEN '1s' THEN 1 WHEN '1m' THEN 60 WHEN '1h' THEN 3600 ELSE 86400 END AS step FROM c),
closed AS (SELECT DISTINCT closed_date FROM market_closures WHERE calendar = 'nyse-daily'),
days AS (SELECT unnest(generate_series(TIMESTAMP '{start}' - INTERVAL 1 DAY, TIMESTAMP '{end}', INTERVAL 1 DAY)) AS t),
g AS (
  SELECT p.name, p.version, d.t FROM p JOIN days d ON d.t BETWEEN p.lo AND p.hi
   WHERE p.calendar = 'everyday' OR (p.calendar = 'weekday' AND dayofweek(d.t) NOT IN (0, 6))
      OR (p.calendar = 'nyse-daily' AND dayofweek(d.t) NOT IN (0, 6) AND CAST(d.t AS DATE) NOT IN (SELECT closed_date FROM closed))
  UNION ALL
  SELECT name, version, unnest(generate_series(lo, hi, to_seconds(step))) AS t FROM p WHERE calendar = 'always-open'
  UNION ALL
  SELECT p.name, p.version, s.session_ts FROM p
    JOIN (SELECT DISTINCT calendar, session_ts FROM custom_sessions) s
      ON s.calendar = p.calendar AND s.session_ts BETWEEN p.lo AND p.hi
   WHERE (epoch_us(s.session_ts) - epoch_us((SELECT min(x.session_ts) FROM custom_sessions x
            WHERE x.calendar = p.calendar AND x.session_ts >= p.lo))) % (p.step * 1000000) = 0),
st AS (SELECT dataset_name, dataset_version, "timestamp" FROM daily_bars WHERE dataset_name = 'eq-daily-ohlc'
       UNION ALL SELECT dataset_name, dataset_version, "timestamp" FROM series_rows WHERE dataset_name <> 'eq-daily-ohlc')
"""


CATALOG_COVERAGE_SQL = "WITH" + catalog_grid_sql(False) + """
SELECT c2.name, c2.version, coalesce(tot.n, 0) AS total_timestamps, coalesce(ret.n, 0) AS returned_timestamps,
       coalesce(ret.n, 0) < coalesce(tot.n, 0) AS partial
FROM (SELECT DISTINCT name, version FROM dataset_catalog) c2
LEFT JOIN (SELECT name, version, count(*) AS n FROM g GROUP BY 1, 2) tot USING (name, version)
LEFT JOIN (SELECT dataset_name AS name, dataset_version AS version, count(DISTINCT "timestamp") AS n FROM st
           WHERE "timestamp" BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30' GROUP BY 1, 2) ret
  USING (name, version)
"""

MISSING_TIMESTAMPS_SQL = "WITH" + catalog_grid_sql(True) + """
SELECT name AS dataset_name, version AS dataset_version, t AS "timestamp" FROM g
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.dataset_name = g.name AND st.dataset_version = g.version
                  AND st."timestamp" = g.t)
"""
