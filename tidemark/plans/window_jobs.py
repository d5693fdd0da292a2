"""Lookback jobs over stored daily bars: moving averages on a calendar grid.

Each job reads only the columns it needs from the stored-bar table, filters
on dataset identity (pushed into the Parquet scan), keeps one value per
``(timestamp, ticker)`` and aggregates trailing windows with
:func:`tidemark.operators.windows.trailing_mean`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf
from tidemark.operators.windows import trailing_mean, window_targets
from tidemark.session import configure, task_count
from tidemark.sources import stored
from tidemark.sources.tables import Tables


def daily_closes(bars: DataFrame, name: str, version: str) -> DataFrame:
    """``timestamp, ticker, close`` of one version at exact midnights, repeated appends once."""
    own = stored.at_midnight(stored.of_version(bars, name, version))
    return stored.first_written(own, ["timestamp", "ticker"], ["close"])


def moving_average(spark: SparkSession, folder: str, version: str = "0.1.0", lookback: str = "5d",
                   start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Per ticker, the mean daily close over a trailing lookback at each everyday midnight.

    The window of ``T`` is ``[T - (N - 1) days, T]``; a short window near gaps
    or the start is fine.  The mean is rounded half up to 2 decimals.
    """
    configure(spark)
    closes = daily_closes(Tables(spark, folder).daily_bars, stored.DAILY_BARS, version)
    return trailing_mean(closes, "ticker", "close", tf.to_datetime(start), tf.DAY_SECONDS,
                         tf.lookback_offset_seconds(lookback), tf.to_datetime(end))


def weekday_lookback_on_everyday_grid(spark: SparkSession, folder: str, version: str = "0.2.0",
                                      start="2024-01-08", end="2024-06-30") -> DataFrame:
    """A five-day elapsed-time window over weekday bars, evaluated on every calendar day.

    Weekend instants of the everyday grid still get a value from the days
    before them; a Monday sees Thursday, Friday and Monday.
    """
    configure(spark)
    closes = daily_closes(Tables(spark, folder).daily_bars, stored.DAILY_BARS, version)
    return trailing_mean(closes, "ticker", "close", tf.to_datetime(start), tf.DAY_SECONDS,
                         tf.lookback_offset_seconds("5d"), tf.to_datetime(end), with_points=True)


def price_quantiles(ticks: DataFrame, lookback: str, percent: tuple[int, ...], start, end) -> DataFrame:
    """Per ticker and midnight of ``[start, end]``, exact quantiles of all finite prices in a trailing lookback of whole days.

    Each day is reduced to how often each price occurred, and only these counts go to the windows that hold
    the day.  A quantile is the least price whose running count reaches its share.  A window of one ticker
    holds no more rows than prices that differ, and the rows of a task don't grow with the feed.
    """
    lo, offset, tasks = tf.to_datetime(start), tf.lookback_offset_seconds(lookback), task_count(ticks)
    ticks = ticks.where(F.col("ticker").isNotNull() & (F.abs("price") < float("inf"))
                        & (F.col("ts") >= tf.add_seconds(tf.ts_lit(lo), -offset)) & (F.col("ts") < tf.add_days(tf.ts_lit(end), 1)))
    day = ticks.select(tf.day_start("ts").alias("_day"), "ticker", "price", "tick_id").repartition(tasks, "_day", "ticker", "price")
    counts = day.dropDuplicates(["_day", "ticker", "price", "tick_id"]).groupBy("_day", "ticker", "price").agg(F.count(F.lit(1)).alias("n"))
    seen = window_targets(counts, "_day", lo, tf.DAY_SECONDS, offset, end).repartition(tasks, "timestamp", "ticker")
    own = Window.partitionBy("timestamp", "ticker")
    # Days with the same price tie, and each sees the counts of all of them.
    ranked = seen.withColumn("upto", F.sum("n").over(own.orderBy("price"))).withColumn("prices", F.sum("n").over(own))
    reached = [F.min(F.when(F.col("upto") * 100 >= F.col("prices") * p, F.col("price"))).alias(f"p{p:02d}") for p in percent]
    return ranked.groupBy("timestamp", "ticker").agg(F.max("prices").alias("prices"), *reached)


def rolling_price_quantiles(spark: SparkSession, folder: str, lookback: str = "5d", percent: tuple[int, ...] = (5, 50, 95),
                            start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Per ticker and everyday midnight, exact quantiles of all trade prices in a trailing lookback."""
    configure(spark)
    return price_quantiles(Tables(spark, folder).trade_ticks, lookback, percent, start, end)


# DuckDB statement of the moving average over the same tables, used as a test
# of the Spark plan: a range join per grid day, with the mean taken in cents.
MOVING_AVERAGE_SQL = """
WITH c AS (
  SELECT timestamp AS d, ticker, arg_min(close, created_at) AS close
  FROM daily_bars
  WHERE dataset_name = 'eq-daily-ohlc' AND dataset_version = '0.1.0'
    AND timestamp = CAST(CAST(timestamp AS DATE) AS TIMESTAMP)
  GROUP BY 1, 2),
g AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS t)
SELECT g.t AS "timestamp", c.ticker,
       CASE WHEN bool_or(isnan(c.close)) THEN CAST('NaN' AS DOUBLE)
            ELSE CAST((2 * sum(CASE WHEN isnan(c.close) THEN 0 ELSE CAST(round(c.close * 100) AS BIGINT) END) + count(*))
                      // (2 * count(*)) AS DOUBLE) / 100 END AS average
FROM g JOIN c ON c.d BETWEEN g.t - INTERVAL 4 DAY AND g.t
GROUP BY 1, 2
"""

WEEKDAY_LOOKBACK_ON_EVERYDAY_GRID_SQL = """
WITH c AS (
  SELECT timestamp AS d, ticker, arg_min(close, created_at) AS close
  FROM daily_bars
  WHERE dataset_name = 'eq-daily-ohlc' AND dataset_version = '0.2.0'
    AND timestamp = CAST(CAST(timestamp AS DATE) AS TIMESTAMP)
  GROUP BY 1, 2),
g AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS t)
SELECT g.t AS "timestamp", c.ticker, count(*) AS points,
       CASE WHEN bool_or(isnan(c.close)) THEN CAST('NaN' AS DOUBLE)
            ELSE CAST((2 * sum(CASE WHEN isnan(c.close) THEN 0 ELSE CAST(round(c.close * 100) AS BIGINT) END) + count(*))
                      // (2 * count(*)) AS DOUBLE) / 100 END AS average
FROM g JOIN c ON c.d BETWEEN g.t - INTERVAL 4 DAY AND g.t
GROUP BY 1, 2
"""

ROLLING_PRICE_QUANTILES_SQL = """
WITH t AS (SELECT DISTINCT ON (tick_id) * FROM trade_ticks WHERE isfinite(price)),
g AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS g),
r AS (SELECT g, ticker, price, count(*) OVER (PARTITION BY g, ticker) AS n, row_number() OVER (PARTITION BY g, ticker ORDER BY price) AS i
      FROM g JOIN t ON t.ts >= g - INTERVAL 4 DAY AND t.ts < g + INTERVAL 1 DAY)
SELECT g AS "timestamp", ticker, n AS prices, min(price) FILTER (i * 100 >= n * 5) AS p05, min(price) FILTER (i * 100 >= n * 50) AS p50,
       min(price) FILTER (i * 100 >= n * 95) AS p95
FROM r GROUP BY 1, 2, 3
"""
