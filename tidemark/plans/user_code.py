"""User code as a table source or a dependent builder.

When a dataset's rows cannot be written as column expressions, a Python
function computes them: it is called once per grid row (an instant, plus
whatever that row carries, such as each dependency's window) and returns a
list of payload dicts.  Calls run in Arrow batches inside ``mapInArrow``,
so the grid stays partitioned across executors; a failing call is retried
with backoff, and a call that still fails fails the task.

Payloads leave Python as JSON text and are checked against the declared
fields in the JVM with the stored-record rules, so no value is coerced
before it is validated.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import payloads as pl
from tidemark.operators import joins
from tidemark.operators.shapes import number_within
from tidemark.plans import dependency_jobs
from tidemark.plans.backfill import SchemaViolation
from tidemark.plans.builders import BuildRequest
from tidemark.session import configure, work_dir
from tidemark.sources.tables import Tables

# Waits before each retry of a failed call, in seconds.
DEFAULT_BACKOFF = (2, 4, 8, 16, 32)

# Rows that are held as Python objects at a time.
ROWS_AT_ONCE = 10_000

# What user code emitted, before its payloads are checked.
EMITTED = pa.schema([("timestamp", pa.timestamp("us")), ("pos", pa.int32()), ("data", pa.string())])

UserFunction = Callable[[dict], Sequence[dict]]


def call_with_retries(fn: UserFunction, row: dict, backoff: Sequence[float] = DEFAULT_BACKOFF,
                      sleep: Callable[[float], None] = time.sleep) -> Sequence[dict]:
    """``fn(row)``, retried after each wait in ``backoff`` while it raises; the last error propagates."""
    for wait in (*backoff, None):
        try:
            return fn(row)
        except Exception:
            if wait is None:
                raise
            sleep(wait)
    raise AssertionError("unreachable")


def _jsonable(v):
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        return v.isoformat()
    return v


class WindowRows(Sequence):
    """The rows of one window as dicts, each made only when it is read.

    A window may hold a whole cross-section for every instant of its lookback.
    It stays in Arrow's compact form, so its dicts are never all in memory
    unless the user code keeps them.
    """

    def __init__(self, rows: pa.StructArray):
        self._rows = rows

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, i):
        if isinstance(i, slice):
            return [self[k] for k in range(*i.indices(len(self)))]
        i = range(len(self))[i]
        return self._dicts(self._rows.slice(i, 1))[0]

    def __iter__(self) -> Iterator[dict]:
        for start in range(0, len(self), ROWS_AT_ONCE):
            yield from self._dicts(self._rows.slice(start, ROWS_AT_ONCE))

    @staticmethod
    def _dicts(rows: pa.StructArray) -> list[dict]:
        names, columns = [f.name for f in rows.type], []
        for column in rows.flatten():
            values = column.to_pylist()
            columns.append([v and pd.Timestamp(v) for v in values] if pa.types.is_timestamp(column.type) else values)
        return [dict(zip(names, values)) for values in zip(*columns)]


def grid_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Each row of ``batch`` as a dict, with its arrays of structs as :class:`WindowRows`."""
    windows = [f.name for f in batch.schema if pa.types.is_list(f.type) and pa.types.is_struct(f.type.value_type)]
    plain = batch.select([n for n in batch.schema.names if n not in windows]).to_pandas().to_dict("records")
    for i, row in enumerate(plain):
        held = {n: batch.column(n)[i].values for n in windows}
        yield row | {n: None if rows is None else WindowRows(rows) for n, rows in held.items()}


def run_user_code(grid: DataFrame, fn: UserFunction, fields: list[tuple[str, str]],
                  backoff: Sequence[float] = DEFAULT_BACKOFF, sleep: Callable[[float], None] = time.sleep
                  ) -> DataFrame:
    """Rows emitted by ``fn`` for every grid row, checked and typed: ``timestamp, pos, <fields>``.

    ``grid`` must have ``timestamp``; all its columns are passed to ``fn`` as
    a dict, arrays of structs as :class:`WindowRows`.  Raises :class:`SchemaViolation` when any emitted payload breaks
    the declared fields (unexpected or missing keys, wrong JSON types).
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in grid_rows(batch):
                for pos, payload in enumerate(call_with_retries(fn, row, backoff, sleep)):
                    out.append({"timestamp": row["timestamp"], "pos": pos,
                                "data": json.dumps({k: _jsonable(v) for k, v in payload.items()}, allow_nan=True)})
                if len(out) >= ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(out, EMITTED)
                    out = []
            yield pa.RecordBatch.from_pylist(out, EMITTED)

    work_dir(grid.sparkSession)
    emitted = grid.mapInArrow(emit, "timestamp timestamp_ntz, pos int, data string")
    declared = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in fields])
    checked = (pl.with_parsed(emitted)
               .withColumn("_check", pl.payload_error(F.col("payload"), declared, F.lit(True)))
               .checkpoint())
    bad = checked.where(F.col("_check.error").isNotNull()).select("timestamp", "data", "_check.*").limit(5).collect()
    if bad:
        raise SchemaViolation(f"user code emitted invalid rows: {[tuple(r) for r in bad]}")
    return pl.decode_fields(checked, fields).select("timestamp", "pos", *[n for n, _ in fields])


def stored_by(fn: UserFunction, split_by: Sequence[str] = ("ticker",), backoff: Sequence[float] = DEFAULT_BACKOFF
              ) -> Callable[[BuildRequest], DataFrame]:
    """The ``builder`` argument that makes :func:`~tidemark.plans.backfill.backfill` store what ``fn`` returns.

    ``fn`` is called once per missing instant and ``split_by`` key, with each
    dependency's rows of that key and lookback, oldest first, as
    ``<dependency>_rows``.  A dependency without such rows passes None.  A
    dataset without dependencies gets one call per missing instant.
    """
    def build(req: BuildRequest) -> DataFrame:
        calls = None
        for name, rows in req.deps.items():
            pairs = joins.lookback_pairs(req.instants, rows, req.anchor, req.step_seconds, req.offsets[name], req.end)
            values = [c for c in rows.columns if c not in ("timestamp", "row_idx", "created_at")]
            window = joins.collect_window(pairs, ["dep_timestamp", *values], ["dep_timestamp", "row_idx"],
                                          f"{name}_rows", list(split_by))
            calls = window if calls is None else calls.join(window, ["timestamp", *split_by], "full")
        calls = req.instants.select("timestamp") if calls is None else calls
        return run_user_code(calls, fn, list(req.definition.fields), backoff).drop("pos")
    return build


def _uniform(key: str) -> float:
    """A repeatable uniform draw in [0, 1) from the text ``key``."""
    return int.from_bytes(hashlib.sha256(key.encode()).digest()[:7], "big") / float(1 << 56)


def synthetic_bar(row: dict) -> list[dict]:
    """One synthetic OHLC bar for the row's ticker and instant, repeatable from those two values.

    open is uniform in [100, 300); high adds [0, 50); low subtracts [0, 30);
    close adds [-10, 20); all to 2 decimals.
    """
    key = f"{row['ticker']}|{pd.Timestamp(row['timestamp']).isoformat()}"
    o = round(100 + 200 * _uniform(key + "|open"), 2)
    return [{"ticker": row["ticker"], "open": o, "high": round(o + 50 * _uniform(key + "|high"), 2),
             "low": round(o - 30 * _uniform(key + "|low"), 2), "close": round(o - 10 + 30 * _uniform(key + "|close"), 2)}]


def root_builder(spark: SparkSession, folder: str, start="2024-01-01", end="2024-06-30",
                 fn: UserFunction = synthetic_bar, backoff: Sequence[float] = DEFAULT_BACKOFF) -> DataFrame:
    """User code as a table source: one call per everyday midnight and symbol of the tick feed."""
    configure(spark)
    symbols = Tables(spark, folder).trade_ticks.select("ticker").distinct()
    days = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"), F.expr("INTERVAL 1 DAY"))
    grid = symbols.select(F.explode(days).alias("timestamp"), "ticker")
    fields = [("ticker", "str"), ("open", "float"), ("high", "float"), ("low", "float"), ("close", "float")]
    return run_user_code(grid, fn, fields, backoff).drop("pos")


def signal_from_windows(row: dict) -> list[dict]:
    """Per ticker: the latest close in its window over the latest average in its window, minus one."""
    def latest(rows, value):
        best = {}
        for r in rows if rows is not None else []:
            best[r["ticker"]] = r[value]
        return best

    closes, averages = latest(row["close_rows"], "close"), latest(row["mavg_rows"], "average")
    out = []
    for ticker in sorted(set(closes) & set(averages), key=lambda s: s.encode()):
        if averages[ticker]:
            out.append({"ticker": ticker, "score": round(closes[ticker] / averages[ticker] - 1, 6)})
    return out


def latest_signal(row: dict) -> list[dict]:
    """The ticker's latest close in its window over its latest average, minus one; nothing without both or for an average of 0."""
    closes, averages = row["eq-close_rows"], row["eq-mavg_rows"]
    if closes is None or averages is None or not averages[-1]["average"]:
        return []
    return [{"ticker": row["ticker"], "score": float(closes[-1]["close"] / averages[-1]["average"] - 1)}]


def dependent_builder(spark: SparkSession, folder: str, name: str = "eq-signal", version: str = "0.1.0",
                      start="2024-01-01", end="2024-06-30", fn: UserFunction = signal_from_windows,
                      backoff: Sequence[float] = DEFAULT_BACKOFF, split_by: list[str] | None = None) -> DataFrame:
    """User code fed, at each grid instant, every dependency's rows from its own lookback window.

    With ``split_by`` (such as ``["ticker"]``) the user code is called once per
    instant and key with only that key's rows, so one call never holds a whole
    cross-section; rows are then numbered per instant by key and emit order.
    """
    windows = dependency_jobs.align_dependencies(spark, folder, name, version, start, end, split_by)
    out = run_user_code(windows, fn, [("ticker", "str"), ("score", "float")], backoff)
    if not split_by:
        return out.select("timestamp", F.col("pos").alias("row_idx"), "ticker", "score")
    return number_within(out, "timestamp", ["ticker", "pos"], "row_idx").select(
        "timestamp", "row_idx", "ticker", "score")


# HTTP statuses worth asking again: rate limited, or a server-side failure.
RETRY_STATUSES = (429, 500, 502, 503, 504)

Fetch = Callable[[str, dt.date], tuple[int, str | None]]


def fetch_replies(pairs: DataFrame, fetch: Fetch, concurrency: int, backoff: Sequence[float] = DEFAULT_BACKOFF,
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Ask a vendor for each ``(session_date, ticker)`` and return its replies as a table.

    ``fetch(ticker, date)`` returns ``(status, body)``.  The pairs are spread
    over ``concurrency`` partitions, each calling one pair at a time, so at
    most that many requests are in flight.  A call that raises, or answers a
    status in :data:`RETRY_STATUSES`, is retried after each wait in
    ``backoff``; the last answer is kept.  The result has the columns of the
    vendor replies table, so the close is read by the same JVM-side parsing.
    """
    def ask(ticker: str, date: dt.date) -> tuple[int, str | None]:
        answer = (None, None)
        for wait in (*backoff, None):
            try:
                answer = fetch(ticker, date)
                if answer[0] not in RETRY_STATUSES:
                    return answer
            except Exception:
                if wait is None:
                    raise
            if wait is not None:
                sleep(wait)
        return answer

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"ticker": [], "session_date": [], "fetched_at": [], "status": [], "body": []}
            for row in batch.itertuples(index=False):
                status, body = ask(row.ticker, row.session_date)
                out["ticker"].append(row.ticker)
                out["session_date"].append(row.session_date)
                out["fetched_at"].append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                out["status"].append(status)
                out["body"].append(body)
            yield pd.DataFrame({"ticker": pd.Series(out["ticker"], dtype=object),
                                "session_date": pd.Series(out["session_date"], dtype=object),
                                "fetched_at": pd.Series(out["fetched_at"], dtype="datetime64[us]"),
                                "status": pd.Series(out["status"], dtype="int32"),
                                "body": pd.Series(out["body"], dtype=object)})

    work_dir(pairs.sparkSession)
    replies = (pairs.select("session_date", "ticker").repartition(concurrency)
               .mapInPandas(call, "ticker string, session_date date, fetched_at timestamp_ntz, status int, body string")
               .checkpoint())
    reply_id = F.xxhash64("ticker", "session_date", "fetched_at")
    return replies.select(reply_id.alias("reply_id"), "ticker", "session_date", "fetched_at", "status", "body")
