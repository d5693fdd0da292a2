"""Builders: DataFrame functions that compute a dataset's rows at its missing instants.

A builder receives a :class:`BuildRequest` (the missing instants, the grid
they lie on, each dependency's stored rows over the needed range, and the raw
sources) and returns ``timestamp`` plus the dataset's declared fields.  The
backfill numbers rows, stamps ``created_at``, validates and appends.

Builders are looked up by the ``builder`` name of a definition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf
from tidemark.operators import joins
from tidemark.operators.windows import trailing_mean
from tidemark.sources import ticks as tk
from tidemark.sources import vendor


@dataclass(frozen=True)
class Definition:
    """A dataset version as declared: calendar, step, start date, builder and ordered fields."""

    name: str
    version: str
    calendar: str
    granularity: str
    start_date: dt.datetime
    builder: str
    fields: tuple[tuple[str, str], ...]

    @classmethod
    def from_row(cls, row) -> Definition:
        return cls(row["name"], row["version"], row["calendar"], row["granularity"],
                   tf.to_datetime(row["start_date"]), row["builder"],
                   tuple((f["name"], f["type"]) for f in row["fields"]))

    @property
    def daily(self) -> bool:
        return self.granularity == "1d"

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.fields]


@dataclass
class Sources:
    """Raw inputs that root datasets are built from."""

    ticks: DataFrame | None = None
    vendor_replies: DataFrame | None = None
    closures: DataFrame | None = None
    sessions: DataFrame | None = None


@dataclass
class BuildRequest:
    """What a builder sees: missing instants on a grid, dependency rows and sources."""

    definition: Definition
    instants: DataFrame
    anchor: dt.datetime
    step_seconds: int
    start: dt.datetime
    end: dt.datetime
    deps: dict[str, DataFrame] = field(default_factory=dict)
    offsets: dict[str, int] = field(default_factory=dict)
    sources: Sources = field(default_factory=Sources)
    quarantine: list[DataFrame] = field(default_factory=list)


Builder = Callable[[BuildRequest], DataFrame]


def _ticks_between(req: BuildRequest, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Priced ticks with ``lo <= ts < hi``; the bounds reach the Parquet scan as pushed filters."""
    return (req.sources.ticks.where((F.col("ts") >= tf.ts_lit(lo)) & (F.col("ts") < tf.ts_lit(hi))
                                    & F.col("price").isNotNull()))


def daily_bars_from_ticks(req: BuildRequest) -> DataFrame:
    """OHLC of each ticker's priced prints in ``[T, T + 1 day)`` for each missing midnight ``T``."""
    ticks = _ticks_between(req, req.start, req.end + dt.timedelta(days=1))
    return tk.bars(ticks, tf.day_start("ts"), volume=False, instants=req.instants)


def minute_bars_from_ticks(req: BuildRequest) -> DataFrame:
    """OHLCV of each ticker's priced prints in ``[T, T + 1 minute)`` for each missing minute ``T``.

    Minutes keep the grid's phase: a grid anchored at ``hh:mm:30`` buckets
    prints from its own anchor, not from the epoch.
    """
    ticks = _ticks_between(req, req.start, req.end + dt.timedelta(minutes=1))
    step = req.step_seconds * tf.MICROS_PER_SECOND
    base = tf.epoch_micros(tf.ts_lit(req.anchor))
    bucket = tf.from_epoch_micros(base + F.floor((tf.epoch_micros("ts") - base) / F.lit(step)) * F.lit(step))
    return tk.bars(ticks, bucket, volume=True, instants=req.instants)


def _dep(req: BuildRequest, index: int = 0) -> tuple[str, DataFrame]:
    name = sorted(req.deps)[index]
    return name, req.deps[name]


def _once(rows: DataFrame, values: list[str]) -> DataFrame:
    """One row per ``(timestamp, ticker)``: the earliest written, so a double append counts once."""
    pick = F.min_by(F.struct(*[F.col(v) for v in values]), F.struct("created_at", "row_idx"))
    return rows.groupBy("timestamp", "ticker").agg(pick.alias("_v")).select(
        "timestamp", "ticker", *[F.col(f"_v.{v}").alias(v) for v in values])


def close_of_bars(req: BuildRequest) -> DataFrame:
    """Each ticker's close at exactly ``T`` from the bar dependency; a close that is not finite goes to quarantine."""
    _, bars = _dep(req)
    closes = _once(bars, ["close"]).join(req.instants, "timestamp", "left_semi")
    finite = ~F.isnan("close") & (F.abs("close") < float("inf"))
    req.quarantine.append(closes.where(~finite).select("timestamp", "ticker"))
    return closes.where(finite)


def moving_average_of_closes(req: BuildRequest) -> DataFrame:
    """Per ticker, the mean close over the dependency's lookback, half up to 2 decimals."""
    name, closes = _dep(req)
    means = trailing_mean(_once(closes, ["close"]), "ticker", "close", req.anchor, req.step_seconds,
                          req.offsets[name], req.end)
    return means.join(req.instants, "timestamp", "left_semi")


def signal_of_close_and_average(req: BuildRequest) -> DataFrame:
    """Per ticker, how far the latest close in its window stands above the latest average: close / average - 1.

    Each input is reduced to one value per ``(T, ticker)`` with ``max_by``
    before the two are joined, so the inputs never multiply.
    """
    latest = {}
    for name, rows in req.deps.items():
        value = "close" if "close" in rows.columns else "average"
        pairs = joins.lookback_pairs(req.instants, _once(rows, [value]), req.anchor, req.step_seconds,
                                     req.offsets[name], req.end)
        latest[value] = pairs.groupBy("timestamp", "ticker").agg(
            F.max_by(value, "dep_timestamp").alias(value))
    both = latest["close"].join(latest["average"], ["timestamp", "ticker"])
    score = F.when(F.col("average") != 0, F.round(F.col("close") / F.col("average") - 1, 6))
    return both.select("timestamp", "ticker", score.alias("score")).where(F.col("score").isNotNull())


def vendor_session_closes(req: BuildRequest) -> DataFrame:
    """The vendor's close per session and ticker; pairs with no usable close go to quarantine."""
    sessions = req.instants.select(F.col("timestamp").cast("date").alias("date"))
    closes, quarantine = vendor.vendor_closes(req.sources.vendor_replies, sessions)
    req.quarantine.append(quarantine)
    return closes


def _in_windows(req: BuildRequest) -> DataFrame:
    """The dependency's rows paired with each missing instant whose window holds them."""
    name, rows = _dep(req)
    return joins.lookback_pairs(req.instants, rows, req.anchor, req.step_seconds, req.offsets[name], req.end)


def latest_rate_of_day(req: BuildRequest) -> DataFrame:
    """Per ticker, the latest hourly rate in the window; of rows at one instant, the last in their order."""
    rate = F.max_by("rate", F.struct("dep_timestamp", "row_idx")).alias("rate")
    return _in_windows(req).groupBy("timestamp", "ticker").agg(rate)


def auction_of_minute_bars(req: BuildRequest) -> DataFrame:
    """Per auction session and ticker, the close of the latest minute bar in the window and the window's volume."""
    return _in_windows(req).groupBy("timestamp", "ticker").agg(
        F.max_by("close", "dep_timestamp").alias("price"), F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"))


# Builder names of the dataset definitions and the functions that build them.
BUILDERS: dict[str, Builder] = {
    "ticks_to_daily.py": daily_bars_from_ticks,
    "ticks_to_minute.py": minute_bars_from_ticks,
    "close.py": close_of_bars,
    "mavg.py": moving_average_of_closes,
    "signal.py": signal_of_close_and_average,
    "fx_daily.py": latest_rate_of_day,
    "auction.py": auction_of_minute_bars,
    "vendor_close.py": vendor_session_closes,
}
