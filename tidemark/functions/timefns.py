"""Instants, steps and lookbacks as Spark column expressions.

All instants are naive ``TIMESTAMP_NTZ`` values with microsecond precision.
Arithmetic is done on whole microseconds since the epoch so that grids and
windows are exact.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400

# Seconds in one unit of a step or lookback: s, m, h, d.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}

# The steps a dataset may declare.
GRANULARITIES = ("1s", "1m", "1h", "1d")

_LOOKBACK = re.compile(r"([0-9]+)([smhd])")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A naive instant literal; a bare date means midnight."""
    return F.lit(to_datetime(value)).cast("timestamp_ntz")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive instant (session zone UTC)."""
    return F.unix_micros(col_of(ts).cast("timestamp"))


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def day_start(ts: Column | str) -> Column:
    """Midnight of the instant's date."""
    return col_of(ts).cast("date").cast("timestamp_ntz")


def is_midnight(ts: Column | str) -> Column:
    """True when hour, minute, second and microsecond are all zero."""
    c = col_of(ts)
    return c == day_start(c)


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday (``dayofweek`` counts Sunday as 1, Saturday as 7)."""
    return F.dayofweek(col_of(ts)).isin(1, 7)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return col_of(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), s.cast("decimal(18,6)"))


def add_days(ts: Column | str, days: Column | int) -> Column:
    d = days if isinstance(days, Column) else F.lit(int(days))
    return col_of(ts) + F.make_dt_interval(d)


def step_seconds(granularity: str) -> int:
    """Seconds of a declared step such as ``1h``; other steps are rejected."""
    if granularity not in GRANULARITIES:
        raise ValueError(f"unsupported granularity {granularity!r}")
    return UNIT_SECONDS[granularity[-1]]


def step_seconds_col(granularity: Column | str) -> Column:
    g = col_of(granularity)
    return (F.when(g == "1s", 1).when(g == "1m", 60).when(g == "1h", 3600)
            .when(g == "1d", DAY_SECONDS).cast("bigint"))


def lookback_offset_seconds(lookback: str | None) -> int:
    """Start offset of an inclusive lookback: ``N`` units cover ``N - 1`` units back.

    ``5d`` is four days, ``24h`` 23 hours, ``1d`` zero.  No lookback is zero.
    ``0d``, ``5x``, ``d`` and the empty string are errors.
    """
    if lookback is None:
        return 0
    m = _LOOKBACK.fullmatch(lookback)
    if not m or int(m.group(1)) < 1:
        raise ValueError(f"invalid lookback {lookback!r}")
    return (int(m.group(1)) - 1) * UNIT_SECONDS[m.group(2)]


def lookback_kind_col(lookback: Column | str) -> Column:
    """``none``, ``valid`` or ``invalid`` for a lookback text column."""
    lb = col_of(lookback)
    n = F.regexp_extract(lb, r"^([0-9]+)[smhd]\z", 1)
    valid = (n != "") & (n.try_cast("decimal(38,0)") >= 1)
    return F.when(lb.isNull(), "none").when(valid, "valid").otherwise("invalid")


def lookback_offset_col(lookback: Column | str) -> Column:
    """Offset seconds of a lookback text column: 0 for none, null when invalid."""
    lb = col_of(lookback)
    n = F.regexp_extract(lb, r"^([0-9]+)[smhd]\z", 1).try_cast("bigint")
    unit = F.regexp_extract(lb, r"^[0-9]+([smhd])\z", 1)
    unit_s = (F.when(unit == "s", 1).when(unit == "m", 60).when(unit == "h", 3600)
              .when(unit == "d", DAY_SECONDS))
    kind = lookback_kind_col(lb)
    return (F.when(kind == "none", F.lit(0).cast("bigint"))
            .when(kind == "valid", ((n - 1) * unit_s).cast("bigint")))


# ISO 8601 layouts accepted for range bounds: a date, or a date and a time
# separated by T or one space, with optional seconds and a 1-6 digit fraction.
ISO_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"


def parse_iso(text: Column | str) -> Column:
    """Naive instant from ISO text, null for any other layout, zone or impossible value."""
    t = col_of(text)
    return F.when(t.rlike(ISO_LAYOUT), (F.regexp_replace(t, "T", " ")).try_cast("timestamp_ntz"))


def format_iso(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only when microseconds are not zero."""
    c = col_of(ts)
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(c.isNotNull(), F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac)))


def floor_to_step(ts: Column | str, step_seconds: int) -> Column:
    """The instant rounded down to a whole number of steps since the epoch."""
    step = step_seconds * MICROS_PER_SECOND
    return from_epoch_micros(F.floor(epoch_micros(ts) / F.lit(step)) * F.lit(step))


def minute_start(ts: Column | str) -> Column:
    """Start of the minute holding the instant."""
    return floor_to_step(ts, 60)
