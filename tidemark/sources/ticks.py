"""The trade-tick feed: deduplication and bars.

Prints may be delivered twice (identical rows under one ``tick_id``), may
arrive late and may lack a price or size.  Bars take the first and last price
by ``(ts, tick_id)``, which is exact under repeated deliveries, so only sums
(volume) need the feed deduplicated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf
from tidemark.operators.shapes import number_within
from tidemark.session import bounded_broadcast


def dedupe_ticks(ticks: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ``tick_id``; copies are identical, so any one is kept.

    The shuffle is keyed by ``tick_id``, which spreads evenly even when one
    ticker carries a large share of the prints.  Prints are sorted to find
    copies; with ``tasks`` they are dealt over that many tasks first, so that
    what one task sorts depends neither on the files nor on the feed's size.
    """
    dealt = ticks.repartition(tasks, "tick_id") if tasks else ticks
    return dealt.dropDuplicates(["tick_id"])


def order_key() -> Column:
    """Event order of prints: trade time, then sequence number."""
    return F.struct(F.col("ts"), F.col("tick_id"))


def bar_aggregates(volume: bool) -> list[Column]:
    aggs = [
        F.min_by("price", order_key()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order_key()).alias("close"),
    ]
    if volume:
        aggs.append(F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"))
    return aggs


def bars(ticks: DataFrame, bucket: Column, volume: bool, instants: DataFrame | None = None) -> DataFrame:
    """OHLC(V) bars per ``(timestamp, ticker)`` where ``bucket`` maps a print to its bar instant.

    Prints without a price are left out, and with ``instants`` so are those of
    any other bar, before anything is shuffled.  With ``volume`` a redelivered
    print adds its size once: prints are partitioned by their bar, and copies
    are dropped and bars aggregated within that one partitioning.
    """
    priced = ticks.where(F.col("price").isNotNull()).withColumn("timestamp", bucket)
    if instants is not None:
        priced = priced.join(bounded_broadcast(instants.select("timestamp")), "timestamp", "left_semi")
    if volume:
        priced = priced.repartition("timestamp", "ticker").dropDuplicates(["timestamp", "ticker", "tick_id"])
    return priced.groupBy("timestamp", "ticker").agg(*bar_aggregates(volume))


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Daily OHLC per ticker, stamped at the day's midnight."""
    return bars(ticks, tf.day_start("ts"), volume=False)


def minute_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """One-minute OHLCV per ticker, stamped at the minute's start."""
    return bars(ticks, tf.minute_start("ts"), volume=True)


def daily_close_from_ticks(ticks: DataFrame) -> DataFrame:
    """Close of each ticker and day: the last priced print by ``(ts, tick_id)``."""
    return (ticks.where(F.col("price").isNotNull())
            .withColumn("timestamp", tf.day_start("ts"))
            .groupBy("timestamp", "ticker")
            .agg(F.max_by("price", order_key()).alias("close")))


def number_tickers(df: DataFrame) -> DataFrame:
    """``row_idx``: the rank of each ticker within its instant, from 0, by byte order."""
    return number_within(df, "timestamp", ["ticker"], "row_idx")


def late_ticks(ticks: DataFrame, allowed_seconds: float = 600.0) -> DataFrame:
    """Per ticker and trade date, prints received more than ``allowed_seconds`` after their trade.

    Each print counts once.  ``max_delay_seconds`` keeps microseconds as the
    fraction.
    """
    delay = (tf.epoch_micros("received_at") - tf.epoch_micros("ts")) / F.lit(float(tf.MICROS_PER_SECOND))
    # Copies are identical, so the few late prints can be picked before copies are dropped.
    late = dedupe_ticks(ticks.select("tick_id", "ticker", "ts", "received_at").withColumn("delay", delay)
                        .where(F.col("delay") > F.lit(float(allowed_seconds))))
    return (late.groupBy("ticker", F.col("ts").cast("date").alias("trade_date"))
            .agg(F.count("*").alias("late_ticks"), F.max("delay").alias("max_delay_seconds")))
