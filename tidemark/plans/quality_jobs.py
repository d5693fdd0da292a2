"""Data-quality jobs over stored rows, the tick feed and API requests.

They find what the built-or-not rule hides (tickers missing from a stored
cross-section), what concurrent writers leave (double appends), rows a
calendar never produces, version drift, late prints, and malformed requests.
Each is a set-based plan of aggregates and equi joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions import timefns as tf
from tidemark.plans.window_jobs import price_quantiles
from tidemark.session import bounded_broadcast, configure, fresh_path, task_count
from tidemark.sources import stored, ticks
from tidemark.sources.synthetic import synthetic_bars
from tidemark.sources.tables import Tables

KEY = ["dataset_name", "dataset_version"]
EPOCH = dt.datetime(1970, 1, 1)


def ticker_gaps(spark: SparkSession, folder: str, version: str = "0.1.0") -> DataFrame:
    """``(timestamp, ticker)`` where a stored midnight of the version lies inside the ticker's span
    but the ticker has no row there.

    Per ticker, consecutive stored instants are paired with ``lag``; only the
    midnights strictly inside a gap are generated, and they are kept when the
    version stored something there.  Work grows with the gaps, not with
    instants times tickers.
    """
    configure(spark)
    rows = stored.at_midnight(stored.of_version(Tables(spark, folder).daily_bars, stored.DAILY_BARS, version))
    have = rows.select("ticker", "timestamp").distinct()
    by_ticker = Window.partitionBy("ticker").orderBy("timestamp")
    gaps = (have.withColumn("_prev", F.lag("timestamp").over(by_ticker))
            .where(F.col("_prev").isNotNull()
                   & (F.col("timestamp") > tf.add_days("_prev", 1))))
    inside = gaps.select("ticker", F.explode(F.sequence(tf.add_days("_prev", 1), tf.add_days("timestamp", -1),
                                                         F.expr("INTERVAL 1 DAY"))).alias("timestamp"))
    instants = rows.select("timestamp").distinct()
    return inside.join(instants, "timestamp", "left_semi").select("timestamp", "ticker")


def double_appended_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-sections written more than once: rows beyond the first of each group, per instant."""
    configure(spark)
    t = Tables(spark, folder)
    bar_groups = t.daily_bars.groupBy(*KEY, "timestamp", "ticker").agg(F.count(F.lit(1)).alias("_n"))
    record_groups = t.series_rows.groupBy(*KEY, "timestamp", "data").agg(F.count(F.lit(1)).alias("_n"))
    extra = (bar_groups.select(*KEY, "timestamp", "_n").unionByName(record_groups.select(*KEY, "timestamp", "_n"))
             .where(F.col("_n") > 1))
    return extra.groupBy(*KEY, "timestamp").agg(F.sum(F.col("_n") - 1).cast("bigint").alias("extra_rows"))


def off_grid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows at instants their dataset's calendar and step never produce, or before its start date.

    Definitions, closures and sessions are calendar tables, broadcast to the
    stored rows; the rows are counted per instant and reason.
    """
    configure(spark)
    t = Tables(spark, folder)
    defs = bounded_broadcast(t.dataset_catalog.dropDuplicates(["name", "version"]).select(
        F.col("name").alias("dataset_name"), F.col("version").alias("dataset_version"), "calendar",
        tf.step_seconds_col("granularity").alias("_step"), F.col("start_date").cast("timestamp_ntz").alias("_start")))
    rows = (stored.stored_instants(t.daily_bars, t.series_rows)
            .groupBy(*KEY, "timestamp").agg(F.count(F.lit(1)).alias("rows")).join(defs, KEY))
    rows = cal.with_open_flag(rows, t.market_closures, t.custom_sessions)
    since = tf.epoch_micros("timestamp") - tf.epoch_micros("_start")
    on_step = F.pmod(since, F.col("_step") * F.lit(tf.MICROS_PER_SECOND)) == 0
    reason = (F.when(F.col("timestamp") < F.col("_start"), "before_start")
              .when(~F.col("is_open"), "closed")
              .when(~on_step, "off_step"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*KEY, "timestamp", "reason", "rows"))


def version_diff(spark: SparkSession, folder: str, left: str = "0.1.0", right: str = "0.2.0") -> DataFrame:
    """Compare two versions of the daily bars on shared and unshared ``(timestamp, ticker)``.

    Repeated appends count once (earliest written).  Status is ``same`` when
    all four prices are equal, NaN equal to NaN.
    """
    configure(spark)
    bars = Tables(spark, folder).daily_bars
    prices = ["open", "high", "low", "close"]

    def side(version: str, tag: str) -> DataFrame:
        rows = stored.at_midnight(stored.of_version(bars, stored.DAILY_BARS, version))
        once = stored.first_written(rows, ["timestamp", "ticker"], prices)
        return once.select("timestamp", "ticker", F.lit(True).alias(f"_{tag}"),
                           *[F.col(p).alias(f"{tag}_{p}") for p in prices])

    both = side(left, "left").join(side(right, "right"), ["timestamp", "ticker"], "full")
    same = None
    for p in prices:
        eq = F.col(f"left_{p}") == F.col(f"right_{p}")
        same = eq if same is None else same & eq
    status = (F.when(F.col("_right").isNull(), "left_only").when(F.col("_left").isNull(), "right_only")
              .when(same, "same").otherwise("changed"))
    return both.select("timestamp", "ticker", status.alias("status"), "left_close", "right_close")


def late_ticks(spark: SparkSession, folder: str, allowed_seconds: float = 600.0) -> DataFrame:
    """Per ticker and trade date, prints received later than the allowed delay, and the worst delay."""
    configure(spark)
    return ticks.late_ticks(Tables(spark, folder).trade_ticks, allowed_seconds)


def dedupe_ticks(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the tick feed with each redelivered print kept once; returns the written table."""
    configure(spark)
    out_path = out_path or fresh_path(spark, "ticks-clean")
    prints = Tables(spark, folder).trade_ticks
    ticks.dedupe_ticks(prints, task_count(prints)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def split_bad_prints(prints: DataFrame, factor: float, clean_path: str, aside_path: str, lookback: str = "5d") -> DataFrame:
    """Write each print once, either to the clean table or, if its price is far off, to the one set aside; returns the latter's rows with ``level``.

    The level of a ticker on a day is the median of its prices over the trailing lookback.  A price more than
    ``factor`` times above or below it is far off.  Prints without a finite price have none to judge and stay.
    """
    days = prints.where(F.abs("price") < float("inf")).agg(F.min(tf.day_start("ts")).alias("lo"), F.max(tf.day_start("ts")).alias("hi")).first()
    lo, hi = days["lo"] or EPOCH, days["hi"] or EPOCH
    levels = price_quantiles(prints, lookback, (50,), lo, hi).select(F.col("timestamp").alias("_day"), "ticker", F.col("p50").alias("level")).checkpoint()
    dated, known, tasks = prints.withColumn("_day", tf.day_start("ts")), bounded_broadcast(levels), task_count(prints)
    if known is levels:  # too many to broadcast, so prints are sorted for the join
        dated = dated.repartition(tasks, "_day", "ticker")
    judged = dated.join(known, ["_day", "ticker"], "left")
    far = (F.col("price") > F.col("level") * factor) | (F.col("price") * factor < F.col("level"))
    far = F.coalesce((F.abs("price") < float("inf")) & far, F.lit(False))
    # Copies are identical, so they are judged alike and dropped afterwards.
    ticks.dedupe_ticks(judged.where(far).select(*prints.columns, "level"), tasks).write.parquet(aside_path)
    ticks.dedupe_ticks(judged.where(~far).select(*prints.columns), tasks).write.parquet(clean_path)
    return prints.sparkSession.read.parquet(aside_path)


def quarantine_bad_prints(spark: SparkSession, folder: str, factor: float = 3.0, out_root: str | None = None) -> DataFrame:
    """Split the tick feed into a clean table and the prints whose price is far off their ticker's recent level."""
    configure(spark)
    out_root = out_root or fresh_path(spark, "prints")
    aside = split_bad_prints(Tables(spark, folder).trade_ticks, factor, f"{out_root}/clean", f"{out_root}/aside")
    return aside.select("tick_id", "ts", "ticker", "price", "level")


def iso_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Request bounds parsed from ISO text and printed back in canonical ISO form."""
    configure(spark)
    req = Tables(spark, folder).build_requests
    return (req.select("request_id", tf.parse_iso("start_text").alias("start_ts"),
                       tf.parse_iso("end_text").alias("end_ts"))
            .select("request_id", "start_ts", "end_ts", tf.format_iso("start_ts").alias("start_iso"),
                    tf.format_iso("end_ts").alias("end_iso")))


# Three dot-separated decimal numbers without leading zeros.
VERSION_PATTERN = r"^(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)\z"


def classify_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``version`` (as declared), ``verdict`` and the parsed bounds ``start_ts`` and ``end_ts`` to each request."""
    declared = bounded_broadcast(catalog.select(F.col("name").alias("dataset_name"), "version").distinct()
                                 .withColumn("_declared", F.lit(True)))
    req = (requests.withColumn("version", tf.strip(F.col("dataset_version")))
           .withColumn("_s", tf.parse_iso("start_text")).withColumn("_e", tf.parse_iso("end_text"))
           .join(declared, ["dataset_name", "version"], "left"))
    verdict = (F.when(F.col("start_text").isNull() | F.col("end_text").isNull(), "missing_param")
               .when(~F.col("version").rlike(VERSION_PATTERN), "bad_version")
               .when(F.col("_s").isNull() | F.col("_e").isNull(), "bad_time")
               .when(F.col("_declared").isNull(), "unknown_dataset")
               .otherwise("ok"))
    both = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    return req.select(*requests.columns, "version", verdict.alias("verdict"), F.when(both, F.col("_s")).alias("start_ts"),
                      F.when(both, F.col("_e")).alias("end_ts"))


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request: missing bounds, bad version, bad times, unknown dataset, or accepted."""
    configure(spark)
    t = Tables(spark, folder)
    return classify_requests(t.build_requests, t.dataset_catalog).select("request_id", "verdict", "start_ts", "end_ts")


def synthetic_multi_ohlc(spark: SparkSession, folder: str, start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Repeatable synthetic bars for every ticker of the tick feed at every everyday midnight.

    Each symbol expands to the days of the range (an array bounded by the
    calendar), and each bar is a pure function of ticker and instant.
    """
    configure(spark)
    symbols = Tables(spark, folder).trade_ticks.select("ticker").distinct()
    days = F.sequence(tf.ts_lit(start), tf.ts_lit(end), F.expr("INTERVAL 1 DAY"))
    grid = symbols.select(F.explode(days).alias("timestamp"), "ticker")
    bars = synthetic_bars(grid)
    return ticks.number_tickers(bars).select("timestamp", "row_idx", "ticker", "open", "high", "low", "close")


def synthetic_ohlc(spark: SparkSession, folder: str, ticker: str | None = None) -> DataFrame:
    """Repeatable synthetic bars of one symbol at every everyday midnight its tick feed spans.

    Without ``ticker`` the symbol with the most prints is used.  The span is
    the first to the last trade date of that symbol, so the series grows with
    the feed; each bar is a pure function of ticker and instant.
    """
    configure(spark)
    ticks = Tables(spark, folder).trade_ticks
    if ticker is None:
        ticker = ticks.groupBy("ticker").count().orderBy(F.desc("count"), "ticker").first()["ticker"]
    span = ticks.where(F.col("ticker") == ticker).agg(F.min(tf.day_start("ts")).alias("lo"),
                                                      F.max(tf.day_start("ts")).alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("timestamp"),
                       F.lit(ticker).alias("ticker"))
    return synthetic_bars(grid).select("timestamp", F.lit(0).alias("row_idx"), "ticker", "open", "high", "low",
                                       "close")


# DuckDB statements of the same results, used as tests of the Spark plans.

TICKER_GAPS_SQL = """
WITH r AS (SELECT DISTINCT "timestamp", ticker FROM daily_bars
           WHERE dataset_name = 'eq-daily-ohlc' AND dataset_version = '0.1.0'
             AND "timestamp" = CAST(CAST("timestamp" AS DATE) AS TIMESTAMP)),
i AS (SELECT DISTINCT "timestamp" FROM r),
s AS (SELECT ticker, min("timestamp") AS lo, max("timestamp") AS hi FROM r GROUP BY 1)
SELECT i."timestamp", s.ticker FROM i JOIN s ON i."timestamp" BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ticker = s.ticker AND r."timestamp" = i."timestamp")
"""

DOUBLE_APPENDED_TIMESTAMPS_SQL = """
WITH g AS (SELECT dataset_name, dataset_version, "timestamp", count(*) AS n FROM daily_bars
           GROUP BY dataset_name, dataset_version, "timestamp", ticker
           UNION ALL
           SELECT dataset_name, dataset_version, "timestamp", count(*) FROM series_rows
           GROUP BY dataset_name, dataset_version, "timestamp", data)
SELECT dataset_name, dataset_version, "timestamp", sum(n - 1) AS extra_rows FROM g WHERE n > 1 GROUP BY 1, 2, 3
"""

OFF_GRID_ROWS_SQL = """
WITH st AS (SELECT dataset_name, dataset_version, "timestamp" FROM daily_bars WHERE dataset_name = 'eq-daily-ohlc'
            UNION ALL SELECT dataset_name, dataset_version, "timestamp" FROM series_rows
            WHERE dataset_name <> 'eq-daily-ohlc'),
c AS (SELECT DISTINCT name, version, calendar, start_date,
        CAST(CASE granularity WHEN '1s' THEN 1 WHEN '1m' THEN 60 WHEN '1h' THEN 3600 ELSE 86400 END AS BIGINT) AS step
      FROM dataset_catalog),
a AS (SELECT st.dataset_name, st.dataset_version, st."timestamp", count(*) AS rows,
             any_value(c.calendar) AS calendar, any_value(c.start_date) AS start_date, any_value(c.step) AS step
      FROM st JOIN c ON st.dataset_name = c.name AND st.dataset_version = c.version GROUP BY 1, 2, 3),
b AS (SELECT *, "timestamp" = CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) AS mid,
             dayofweek("timestamp") NOT IN (0, 6) AS wk FROM a),
o AS (SELECT *, CASE calendar WHEN 'everyday' THEN mid WHEN 'weekday' THEN mid AND wk
                 WHEN 'always-open' THEN true
                 WHEN 'nyse-daily' THEN mid AND wk AND CAST("timestamp" AS DATE) NOT IN
                      (SELECT closed_date FROM market_closures WHERE calendar = 'nyse-daily')
                 ELSE EXISTS (SELECT 1 FROM custom_sessions x WHERE x.calendar = b.calendar
                              AND x.session_ts = b."timestamp") END AS is_open FROM b)
SELECT dataset_name, dataset_version, "timestamp",
       CASE WHEN "timestamp" < CAST(start_date AS TIMESTAMP) THEN 'before_start'
            WHEN NOT is_open THEN 'closed'
            WHEN (epoch_us("timestamp") - epoch_us(CAST(start_date AS TIMESTAMP))) % (step * 1000000) <> 0
            THEN 'off_step' END AS reason, rows
FROM o WHERE reason IS NOT NULL
"""

VERSION_DIFF_SQL = """
WITH r AS (SELECT dataset_version AS v, "timestamp", ticker,
                  arg_min(open, (created_at, row_idx)) AS o, arg_min(high, (created_at, row_idx)) AS h,
                  arg_min(low, (created_at, row_idx)) AS l, arg_min(close, (created_at, row_idx)) AS c
           FROM daily_bars WHERE dataset_name = 'eq-daily-ohlc' AND dataset_version IN ('0.1.0', '0.2.0')
             AND "timestamp" = CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) GROUP BY 1, 2, 3),
a AS (SELECT * FROM r WHERE v = '0.1.0'), b AS (SELECT * FROM r WHERE v = '0.2.0')
SELECT coalesce(a."timestamp", b."timestamp") AS "timestamp", coalesce(a.ticker, b.ticker) AS ticker,
       CASE WHEN b.v IS NULL THEN 'left_only' WHEN a.v IS NULL THEN 'right_only'
            WHEN a.o IS NOT DISTINCT FROM b.o AND a.h IS NOT DISTINCT FROM b.h AND a.l IS NOT DISTINCT FROM b.l
                 AND a.c IS NOT DISTINCT FROM b.c THEN 'same' ELSE 'changed' END AS status,
       a.c AS left_close, b.c AS right_close
FROM a FULL JOIN b ON a."timestamp" = b."timestamp" AND a.ticker = b.ticker
"""

LATE_TICKS_SQL = """
WITH k AS (SELECT DISTINCT tick_id, ticker, ts, received_at FROM trade_ticks),
d AS (SELECT ticker, CAST(ts AS DATE) AS trade_date, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM k)
SELECT ticker, trade_date, count(*) AS late_ticks, max(delay) AS max_delay_seconds FROM d
WHERE delay > 600 GROUP BY 1, 2
"""

DEDUPE_TICKS_SQL = """
SELECT DISTINCT tick_id, ts, ticker, price, size, venue, received_at FROM trade_ticks
"""

_ISO = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?)?')
            THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"""


def _iso_out(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN strftime({c}, '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN microsecond({c}) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0') "
            f"ELSE '' END END")


ISO_TIMESTAMPS_SQL = f"""
WITH p AS (SELECT request_id, {_ISO.format(c='start_text')} AS start_ts, {_ISO.format(c='end_text')} AS end_ts
           FROM build_requests)
SELECT request_id, start_ts, end_ts, {_iso_out('start_ts')} AS start_iso, {_iso_out('end_ts')} AS end_iso FROM p
"""

REQUEST_OUTCOMES_SQL = f"""
WITH p AS (SELECT *, trim(dataset_version) AS v, {_ISO.format(c='start_text')} AS s, {_ISO.format(c='end_text')} AS e
           FROM build_requests)
SELECT request_id,
  CASE WHEN start_text IS NULL OR end_text IS NULL THEN 'missing_param'
       WHEN NOT regexp_full_match(v, '(0|[1-9][0-9]*)\\.(0|[1-9][0-9]*)\\.(0|[1-9][0-9]*)') THEN 'bad_version'
       WHEN s IS NULL OR e IS NULL THEN 'bad_time'
       WHEN NOT EXISTS (SELECT 1 FROM dataset_catalog c WHERE c.name = p.dataset_name AND c.version = p.v)
       THEN 'unknown_dataset' ELSE 'ok' END AS verdict,
  CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN s END AS start_ts,
  CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN e END AS end_ts
FROM p
"""

QUARANTINE_BAD_PRINTS_SQL = """
WITH t AS (SELECT DISTINCT ON (tick_id) *, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS d FROM trade_ticks WHERE isfinite(price)),
g AS (SELECT DISTINCT d, ticker FROM t),
r AS (SELECT g.d, g.ticker, t.price, count(*) OVER w AS n, row_number() OVER (w ORDER BY t.price) AS i
      FROM g JOIN t ON t.ticker = g.ticker AND t.d BETWEEN g.d - INTERVAL 4 DAY AND g.d WINDOW w AS (PARTITION BY g.d, g.ticker)),
l AS (SELECT d, ticker, min(price) FILTER (i * 2 >= n) AS level FROM r GROUP BY 1, 2)
SELECT tick_id, ts, ticker, price, level FROM t JOIN l USING (d, ticker) WHERE price > 3 * level OR 3 * price < level
"""
