"""Repeatable synthetic OHLC bars, a pure function of ticker and instant.

Each draw is a uniform number in [0, 1) taken from a 64-bit hash of
``(ticker, timestamp, draw number)``, so a ticker's bars never change when
other tickers are added and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(ticker: Column, ts: Column, draw: int) -> Column:
    """A repeatable uniform draw in [0, 1)."""
    h = F.xxhash64(ticker, ts, F.lit(draw))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def synthetic_bars(instants_by_ticker: DataFrame) -> DataFrame:
    """Add ``open, high, low, close`` to rows of ``(timestamp, ticker)``.

    open is uniform in [100, 300); high = open + [0, 50); low = open - [0, 30);
    close = open + [-10, 20); all rounded to 2 decimals.
    """
    t, ts = F.col("ticker"), F.col("timestamp")
    open_ = F.round(F.lit(100.0) + F.lit(200.0) * uniform(t, ts, 1), 2)
    return (instants_by_ticker.withColumn("open", open_)
            .withColumn("high", F.round(F.col("open") + F.lit(50.0) * uniform(t, ts, 2), 2))
            .withColumn("low", F.round(F.col("open") - F.lit(30.0) * uniform(t, ts, 3), 2))
            .withColumn("close", F.round(F.col("open") + F.lit(-10.0) + F.lit(30.0) * uniform(t, ts, 4), 2)))
