"""Trading calendars as column expressions and small Spark tables.

A calendar decides which instants are open and, from any instant, the first
open instant at or after it.  Four calendars are built in:

* ``everyday`` - every midnight;
* ``weekday`` - midnights Monday to Friday;
* ``always-open`` - every instant (the only one that allows intraday steps);
* ``nyse-daily`` - weekday midnights whose date is not an exchange closure.

Any other name is a user calendar whose open instants are listed in a sessions
table (``calendar``, ``session_ts``).  Exchange closures come from a closures
table (``calendar``, ``closed_date``, ``valid_from``, ``valid_to``) that is
trusted only between ``valid_from`` and ``valid_to``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf
from tidemark.session import bounded_broadcast

EVERYDAY = "everyday"
WEEKDAY = "weekday"
ALWAYS_OPEN = "always-open"
NYSE_DAILY = "nyse-daily"
BUILTIN_CALENDARS = (EVERYDAY, WEEKDAY, ALWAYS_OPEN, NYSE_DAILY)
# Calendars whose open instants are midnights only.
MIDNIGHT_CALENDARS = (EVERYDAY, WEEKDAY, NYSE_DAILY)


class CalendarRangeError(ValueError):
    """An instant lies outside the range in which a calendar's closures are known."""


def everyday_next_open(ts: Column | str) -> Column:
    c = tf.col_of(ts)
    return F.when(tf.is_midnight(c), c).otherwise(tf.add_days(tf.day_start(c), 1))


def weekday_next_open(ts: Column | str) -> Column:
    e = everyday_next_open(ts)
    shift = F.when(F.dayofweek(e) == 7, 2).when(F.dayofweek(e) == 1, 1).otherwise(0)
    return tf.add_days(e, shift)


def closure_validity(closures: DataFrame, calendar: str = NYSE_DAILY) -> tuple[dt.date, dt.date]:
    """The dates between which the closures of ``calendar`` are known (one-row summary)."""
    row = (closures.where(F.col("calendar") == calendar)
           .agg(F.min("valid_from").alias("lo"), F.max("valid_to").alias("hi")).first())
    if row is None or row["lo"] is None:
        raise CalendarRangeError(f"no closures are known for {calendar!r}")
    return row["lo"], row["hi"]


def check_within_validity(lo: dt.date | None, hi: dt.date | None, closures: DataFrame,
                          calendar: str = NYSE_DAILY) -> None:
    """Fail when any date in ``[lo, hi]`` lies outside the closures' validity."""
    if lo is None:
        return
    vf, vt = closure_validity(closures, calendar)
    if lo < vf or hi > vt:
        raise CalendarRangeError(
            f"{calendar} closures are known from {vf} to {vt}; dates {lo} to {hi} requested")


def closed_dates(closures: DataFrame, calendar: str = NYSE_DAILY) -> DataFrame:
    """Distinct closed dates of one calendar (a listed day twice counts once)."""
    return (closures.where(F.col("calendar") == calendar)
            .select(F.col("closed_date").alias("date")).distinct())


def session_days(spark: SparkSession, closures: DataFrame, calendar: str = NYSE_DAILY) -> DataFrame:
    """Every date of the closures' validity with its open flag and next open date.

    The table has one row per day of the validity range, so its size is fixed
    by the calendar definition, not by the data.  ``next_open_date`` is null
    when no open date follows before the end of validity.
    """
    vf, vt = closure_validity(closures, calendar)
    n_days = (vt - vf).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(vf), F.col("id").cast("int")).alias("date"))
    closed = closed_dates(closures, calendar).withColumn("closed", F.lit(True))
    flagged = (days.join(bounded_broadcast(closed), "date", "left")
               .withColumn("is_open", ~F.dayofweek("date").isin(1, 7) & F.col("closed").isNull()))
    following = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return flagged.select(
        "date", "is_open",
        F.min(F.when(F.col("is_open"), F.col("date"))).over(following).alias("next_open_date"))


def is_open_simple(ts: Column | str, calendar: str) -> Column:
    """Open test for calendars that need no table: everyday, weekday, always-open."""
    c = tf.col_of(ts)
    if calendar == EVERYDAY:
        return tf.is_midnight(c)
    if calendar == WEEKDAY:
        return tf.is_midnight(c) & ~tf.is_weekend(c)
    if calendar == ALWAYS_OPEN:
        return F.lit(True)
    raise ValueError(f"{calendar!r} needs a closures or sessions table")


def filter_open(df: DataFrame, ts_col: str, calendar: str, closures: DataFrame | None = None,
                sessions: DataFrame | None = None, span_checked: bool = False) -> DataFrame:
    """Keep the rows of ``df`` whose instant ``ts_col`` is open in ``calendar``.

    ``nyse-daily`` fails when a candidate date lies outside the closures'
    validity.  A user calendar keeps instants equal to one of its sessions; an
    unknown calendar keeps nothing.
    """
    if calendar in (EVERYDAY, WEEKDAY, ALWAYS_OPEN):
        return df.where(is_open_simple(ts_col, calendar))
    if calendar == NYSE_DAILY:
        if closures is None:
            raise ValueError("nyse-daily needs the closures table")
        if not span_checked:
            span = df.agg(F.min(F.col(ts_col).cast("date")).alias("lo"),
                          F.max(F.col(ts_col).cast("date")).alias("hi")).first()
            check_within_validity(span["lo"], span["hi"], closures)
        cand = df.where(is_open_simple(ts_col, WEEKDAY)).withColumn("_date", F.col(ts_col).cast("date"))
        closed = closed_dates(closures).withColumnRenamed("date", "_date")
        return cand.join(bounded_broadcast(closed), "_date", "left_anti").drop("_date")
    if sessions is None:
        raise ValueError(f"user calendar {calendar!r} needs the sessions table")
    own = (sessions.where(F.col("calendar") == calendar)
           .select(F.col("session_ts").alias("_session")).distinct())
    return df.join(own, F.col(ts_col) == F.col("_session"), "left_semi")


def with_open_flag(df: DataFrame, closures: DataFrame, sessions: DataFrame, out_col: str = "is_open") -> DataFrame:
    """Add ``out_col``: whether ``timestamp`` is open in the calendar that the row's own ``calendar`` column names.

    Closures and sessions are calendar tables, so they are broadcast and the rows stay where they are.
    """
    closed = bounded_broadcast(closed_dates(closures).select(F.col("date").alias("_date"), F.lit(True).alias("_closed")))
    own = bounded_broadcast(sessions.select("calendar", F.col("session_ts").alias("timestamp")).distinct().withColumn("_session", F.lit(True)))
    c, weekday = F.col("calendar"), is_open_simple("timestamp", WEEKDAY)
    is_open = (F.when(c == EVERYDAY, tf.is_midnight("timestamp"))
               .when(c == WEEKDAY, weekday)
               .when(c == ALWAYS_OPEN, F.lit(True))
               .when(c == NYSE_DAILY, weekday & F.col("_closed").isNull())
               .otherwise(F.col("_session").isNotNull()))
    return (df.withColumn("_date", F.col("timestamp").cast("date")).join(closed, "_date", "left").join(own, ["calendar", "timestamp"], "left")
            .withColumn(out_col, is_open).drop("_date", "_closed", "_session"))


def next_open(spark: SparkSession, df: DataFrame, ts_col: str, calendar: str,
              closures: DataFrame | None = None, sessions: DataFrame | None = None,
              out_col: str = "next_open") -> DataFrame:
    """Add ``out_col``: the first open instant at or after ``ts_col``.

    nyse-daily moves the weekday answer past closed dates; the answer is null
    when it would fall after the end of the closures' validity.  User
    calendars are anchored with :func:`first_open_at_or_after` instead.
    """
    if calendar == ALWAYS_OPEN:
        return df.withColumn(out_col, F.col(ts_col))
    if calendar == EVERYDAY:
        return df.withColumn(out_col, everyday_next_open(ts_col))
    if calendar == WEEKDAY:
        return df.withColumn(out_col, weekday_next_open(ts_col))
    if calendar == NYSE_DAILY:
        # One row per day of the closures' validity: bounded by the calendar definition.
        days = F.broadcast(session_days(spark, closures).select(
            F.col("date").alias("_wk_date"), F.col("next_open_date").alias("_nod")))
        out = (df.withColumn("_wk_date", weekday_next_open(ts_col).cast("date"))
               .join(days, "_wk_date", "left"))
        return out.withColumn(out_col, F.col("_nod").cast("timestamp_ntz")).drop("_wk_date", "_nod")
    raise ValueError(f"next_open over a frame is defined for the built-in calendars, not {calendar!r}")


def _closures_of(closures: DataFrame, calendar: str = NYSE_DAILY) -> tuple[dt.date, dt.date, set[dt.date]]:
    """Validity range and closed dates of one calendar, read from its (small) definitions table."""
    rows = closures.where(F.col("calendar") == calendar).select("closed_date", "valid_from", "valid_to").collect()
    if not rows:
        raise CalendarRangeError(f"no closures are known for {calendar!r}")
    return (min(r["valid_from"] for r in rows), max(r["valid_to"] for r in rows),
            {r["closed_date"] for r in rows})


def first_open_at_or_after(spark: SparkSession, instant: dt.datetime, calendar: str,
                           closures: DataFrame | None = None,
                           sessions: DataFrame | None = None) -> dt.datetime | None:
    """Scalar next open instant, used to anchor a grid.

    Built-in calendars are plain date arithmetic; the exchange calendar walks
    forward past weekends and listed closures and gives None past the end of
    the closures' validity.  A user calendar takes its first session at or
    after the instant.
    """
    if calendar == ALWAYS_OPEN:
        return instant
    if calendar in MIDNIGHT_CALENDARS:
        midnight = dt.datetime(instant.year, instant.month, instant.day)
        day = midnight if instant == midnight else midnight + dt.timedelta(days=1)
        if calendar == EVERYDAY:
            return day
        if calendar == WEEKDAY:
            return day + dt.timedelta(days={5: 2, 6: 1}.get(day.weekday(), 0))
        valid_from, valid_to, closed = _closures_of(closures)
        if instant.date() < valid_from:
            raise CalendarRangeError(f"nyse-daily closures start at {valid_from}; {instant} requested")
        while day.weekday() >= 5 or day.date() in closed:
            day += dt.timedelta(days=1)
        return day if day.date() <= valid_to else None
    row = (sessions.where((F.col("calendar") == calendar) & (F.col("session_ts") >= tf.ts_lit(instant)))
           .agg(F.min("session_ts").alias("n")).first())
    return row["n"]


def calendar_grid(spark: SparkSession, calendar: str, granularity: str, start, end,
                  closures: DataFrame | None = None, sessions: DataFrame | None = None) -> DataFrame:
    """Expected instants of ``calendar`` stepping by ``granularity`` over ``[start, end]``.

    The grid is anchored at the first open instant at or after ``start`` (not
    at the epoch) and keeps ``anchor + k * step`` while it is open and not after
    ``end``.  A step finer than a day on a midnight calendar still yields
    midnights only.  ``end < start`` gives an empty grid.
    """
    start, end = tf.to_datetime(start), tf.to_datetime(end)
    step = tf.step_seconds(granularity)
    empty = spark.range(0).select(F.lit(None).cast("timestamp_ntz").alias("timestamp"))
    if end < start:
        return empty
    anchor = first_open_at_or_after(spark, start, calendar, closures, sessions)
    if anchor is None or anchor > end:
        return empty
    if calendar not in BUILTIN_CALENDARS:
        own = sessions.where((F.col("calendar") == calendar)
                             & F.col("session_ts").between(tf.ts_lit(anchor), tf.ts_lit(end)))
        on_step = F.pmod(tf.epoch_micros("session_ts") - tf.epoch_micros(tf.ts_lit(anchor)),
                         F.lit(step * tf.MICROS_PER_SECOND)) == 0
        return own.where(on_step).select(F.col("session_ts").alias("timestamp")).distinct()
    if calendar in MIDNIGHT_CALENDARS:
        # Every step divides a day and the anchor is a midnight, so the open
        # instants of the grid are exactly the open midnights.
        step = tf.DAY_SECONDS
    n = int((end - anchor).total_seconds() // step) + 1
    grid = uniform_grid(spark, anchor, step, n)
    if calendar == ALWAYS_OPEN:
        return grid
    if calendar == NYSE_DAILY:
        check_within_validity(anchor.date(), end.date(), closures)
    return filter_open(grid, "timestamp", calendar, closures, sessions, span_checked=True)


def uniform_grid(spark: SparkSession, anchor: dt.datetime, step_seconds: int, n: int) -> DataFrame:
    """``anchor + k * step`` for ``k`` in ``[0, n)``, generated in parallel by ``range``."""
    parts = max(1, min(n // 500_000 + 1, 4096))
    base = tf.epoch_micros(tf.ts_lit(anchor))
    return spark.range(0, n, 1, parts).select(
        tf.from_epoch_micros(base + F.col("id") * F.lit(step_seconds * tf.MICROS_PER_SECOND)).alias("timestamp"))
