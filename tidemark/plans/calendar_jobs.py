"""Calendar jobs: expected grids, open-instant filters, next open instants, lookbacks.

Calendars are column expressions (everyday, weekday, always-open) or small
definition tables (exchange closures, user sessions) that are broadcast: their
size is fixed by the calendar definition, never by the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions import timefns as tf
from tidemark.session import bounded_broadcast, configure
from tidemark.sources.tables import Tables

# The grids a calendar report covers: (calendar, step).
GRID_CASES = (("everyday", "1d"), ("weekday", "1d"), ("nyse-daily", "1d"),
              ("always-open", "1h"), ("auction-2x", "1m"), ("weekday", "1h"))


def calendar_grid(spark: SparkSession, folder: str, cases=GRID_CASES,
                  start="2024-01-01 00:00", end="2024-06-30 00:00") -> DataFrame:
    """Expected instants of each ``(calendar, step)`` case between two bounds.

    Each grid is anchored at the calendar's first open instant at or after
    ``start`` and keeps ``anchor + k * step`` up to ``end`` when open.
    """
    configure(spark)
    t = Tables(spark, folder)
    parts = [cal.calendar_grid(spark, c, g, start, end, t.market_closures, t.custom_sessions)
             .select(F.lit(c).alias("calendar"), F.lit(g).alias("granularity"), "timestamp")
             for c, g in cases]
    return reduce(DataFrame.unionByName, parts)


def tick_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trade instants of the tick feed."""
    return Tables(spark, folder).trade_ticks.select(F.col("ts").alias("timestamp")).distinct()


def is_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct trade instant and stored bar instant, flagged when exactly midnight."""
    configure(spark)
    t = Tables(spark, folder)
    instants = (t.trade_ticks.select(F.col("ts").alias("timestamp"))
                .unionByName(t.daily_bars.select("timestamp")).distinct())
    return instants.select("timestamp", tf.is_midnight("timestamp").alias("is_midnight"))


def next_open(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct trade instant and built-in calendar, the first open instant at or after it.

    The distinct instants are computed once; each row then carries all four
    answers (the exchange one from a broadcast table of its calendar days)
    and is turned into one row per calendar.
    """
    configure(spark)
    t = Tables(spark, folder)
    instants = tick_instants(spark, folder)
    answers = instants
    for c in cal.BUILTIN_CALENDARS:
        answers = cal.next_open(spark, answers, "timestamp", c, t.market_closures, out_col=f"_{c}")
    per_calendar = F.array(*[F.struct(F.lit(c).alias("calendar"), F.col(f"_{c}").alias("next_open"))
                             for c in cal.BUILTIN_CALENDARS])
    return answers.select("timestamp", F.inline(per_calendar))


def lookback_start(spark: SparkSession, folder: str) -> DataFrame:
    """Each dependency lookback parsed: ``none``, ``valid`` or ``invalid`` and its start offset."""
    configure(spark)
    links = Tables(spark, folder).dataset_links
    return links.select("name", "version", "dep_name",
                        tf.lookback_kind_col("lookback").alias("kind"),
                        tf.lookback_offset_col("lookback").alias("offset_seconds"))


def candidate_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trade instants together with the midnight of each, each instant once."""
    ts = Tables(spark, folder).trade_ticks.select("ts")
    return (ts.select(F.col("ts").alias("timestamp"))
            .unionByName(ts.select(tf.day_start("ts").alias("timestamp"))).distinct())


def _filter(spark: SparkSession, folder: str, calendar: str) -> DataFrame:
    configure(spark)
    t = Tables(spark, folder)
    return cal.filter_open(candidate_instants(spark, folder), "timestamp", calendar,
                           t.market_closures, t.custom_sessions)


def filter_everyday(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate instants open in the everyday calendar (midnights)."""
    return _filter(spark, folder, cal.EVERYDAY)


def filter_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate instants open in the weekday calendar (Monday to Friday midnights)."""
    return _filter(spark, folder, cal.WEEKDAY)


def filter_always_open(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate instants open in the always-open calendar (all of them)."""
    return _filter(spark, folder, cal.ALWAYS_OPEN)


def filter_nyse_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate instants open in the exchange calendar; fails outside the closures' validity."""
    return _filter(spark, folder, cal.NYSE_DAILY)


def filter_custom_calendar(spark: SparkSession, folder: str, calendar: str = "auction-2x") -> DataFrame:
    """Trade instants truncated to the minute that equal a session of a user calendar."""
    configure(spark)
    t = Tables(spark, folder)
    minutes = t.trade_ticks.select(tf.minute_start("ts").alias("timestamp")).distinct()
    return cal.filter_open(minutes, "timestamp", calendar, t.market_closures, t.custom_sessions)


def clamp_start_date(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records of declared datasets at or after their dataset's start date."""
    configure(spark)
    t = Tables(spark, folder)
    starts = bounded_broadcast(t.dataset_catalog.select(
        F.col("name").alias("dataset_name"), F.col("version").alias("dataset_version"),
        F.col("start_date").cast("timestamp_ntz").alias("_start")).distinct())
    return (t.series_rows.select("id", "dataset_name", "dataset_version", "timestamp")
            .join(starts, ["dataset_name", "dataset_version"])
            .where(F.col("timestamp") >= F.col("_start"))
            .select("id", "dataset_name", "dataset_version", "timestamp"))


# DuckDB statements of the same results, used as tests of the Spark plans.
# DuckDB numbers days of the week from Sunday = 0 to Saturday = 6.

CALENDAR_GRID_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 HOUR)) AS t),
closed AS (SELECT DISTINCT closed_date FROM market_closures WHERE calendar = 'nyse-daily'),
m AS (SELECT t FROM h WHERE t = CAST(CAST(t AS DATE) AS TIMESTAMP))
SELECT 'everyday' AS calendar, '1d' AS granularity, t AS "timestamp" FROM m
UNION ALL SELECT 'weekday', '1d', t FROM m WHERE dayofweek(t) NOT IN (0, 6)
UNION ALL SELECT 'nyse-daily', '1d', t FROM m WHERE dayofweek(t) NOT IN (0, 6)
  AND CAST(t AS DATE) NOT IN (SELECT closed_date FROM closed)
UNION ALL SELECT 'always-open', '1h', t FROM h
UNION ALL SELECT DISTINCT 'auction-2x', '1m', session_ts FROM custom_sessions
  WHERE calendar = 'auction-2x' AND session_ts BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
UNION ALL SELECT 'weekday', '1h', t FROM m WHERE dayofweek(t) NOT IN (0, 6)
"""

IS_MIDNIGHT_SQL = """
SELECT "timestamp", "timestamp" = CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) AS is_midnight
FROM (SELECT ts AS "timestamp" FROM trade_ticks UNION SELECT "timestamp" FROM daily_bars)
"""

NEXT_OPEN_SQL = """
WITH i AS (SELECT DISTINCT ts FROM trade_ticks),
e AS (SELECT ts, CASE WHEN ts = CAST(CAST(ts AS DATE) AS TIMESTAMP) THEN ts
                      ELSE CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY END AS ev FROM i),
w AS (SELECT ts, ev, CASE dayofweek(ev) WHEN 6 THEN ev + INTERVAL 2 DAY
                                        WHEN 0 THEN ev + INTERVAL 1 DAY ELSE ev END AS wk FROM e),
v AS (SELECT min(valid_from) AS lo, max(valid_to) AS hi FROM market_closures WHERE calendar = 'nyse-daily'),
d AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM v),
o AS (SELECT d FROM d WHERE dayofweek(d) NOT IN (0, 6)
        AND d NOT IN (SELECT closed_date FROM market_closures WHERE calendar = 'nyse-daily'))
SELECT ts AS "timestamp", 'always-open' AS calendar, ts AS next_open FROM w
UNION ALL SELECT ts, 'everyday', ev FROM w
UNION ALL SELECT ts, 'weekday', wk FROM w
UNION ALL SELECT ts, 'nyse-daily', (SELECT CAST(min(o.d) AS TIMESTAMP) FROM o WHERE o.d >= CAST(w.wk AS DATE)) FROM w
"""

LOOKBACK_START_SQL = """
SELECT name, version, dep_name,
  CASE WHEN lookback IS NULL THEN 'none'
       WHEN regexp_full_match(lookback, '[0-9]+[smhd]') AND CAST(regexp_extract(lookback, '^([0-9]+)', 1) AS HUGEINT) >= 1
       THEN 'valid' ELSE 'invalid' END AS kind,
  CASE WHEN lookback IS NULL THEN 0
       WHEN regexp_full_match(lookback, '[0-9]+[smhd]') AND CAST(regexp_extract(lookback, '^([0-9]+)', 1) AS HUGEINT) >= 1
       THEN CAST((CAST(regexp_extract(lookback, '^([0-9]+)', 1) AS BIGINT) - 1)
                 * CASE right(lookback, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END AS BIGINT)
  END AS offset_seconds
FROM dataset_links
"""

_CANDIDATES = """
WITH c AS (SELECT ts AS t FROM trade_ticks UNION SELECT CAST(CAST(ts AS DATE) AS TIMESTAMP) FROM trade_ticks)
"""

FILTER_EVERYDAY_SQL = _CANDIDATES + """
SELECT t AS "timestamp" FROM c WHERE t = CAST(CAST(t AS DATE) AS TIMESTAMP)
"""

FILTER_WEEKDAY_SQL = _CANDIDATES + """
SELECT t AS "timestamp" FROM c WHERE t = CAST(CAST(t AS DATE) AS TIMESTAMP) AND dayofweek(t) NOT IN (0, 6)
"""

FILTER_ALWAYS_OPEN_SQL = _CANDIDATES + """
SELECT t AS "timestamp" FROM c
"""

FILTER_NYSE_DAILY_SQL = _CANDIDATES + """
SELECT t AS "timestamp" FROM c WHERE t = CAST(CAST(t AS DATE) AS TIMESTAMP) AND dayofweek(t) NOT IN (0, 6)
  AND CAST(t AS DATE) NOT IN (SELECT closed_date FROM market_closures WHERE calendar = 'nyse-daily')
"""

FILTER_CUSTOM_CALENDAR_SQL = """
SELECT DISTINCT date_trunc('minute', ts) AS "timestamp" FROM trade_ticks
WHERE date_trunc('minute', ts) IN (SELECT session_ts FROM custom_sessions WHERE calendar = 'auction-2x')
"""

CLAMP_START_DATE_SQL = """
SELECT r.id, r.dataset_name, r.dataset_version, r."timestamp"
FROM series_rows r JOIN (SELECT DISTINCT name, version, start_date FROM dataset_catalog) c
  ON r.dataset_name = c.name AND r.dataset_version = c.version
WHERE r."timestamp" >= CAST(c.start_date AS TIMESTAMP)
"""
