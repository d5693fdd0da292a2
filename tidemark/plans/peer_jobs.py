"""Jobs that compare the daily returns of tickers with each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import configure
from tidemark.sources import stored
from tidemark.sources.tables import Tables

# Tickers of one block; two blocks meet in one task.
BLOCK = 1_024
_PEERS = "ticker string, peer string, correlation double, days bigint, place double"


def daily_returns(closes: DataFrame) -> DataFrame:
    """``ticker, days, returns``: each ticker's changes from one calendar day to the next, as two parallel arrays.

    ``closes`` has one ``ticker, day, close`` row a day.  A day whose day before has no close has no return.
    """
    before = Window.partitionBy("ticker").orderBy("day")
    change = closes.select("ticker", F.unix_date("day").alias("day"), F.lag("day").over(before).alias("_last"),
                           (F.col("close") / F.lag("close").over(before) - 1).alias("change"))
    change = change.where((F.unix_date("_last") == F.col("day") - 1) & (F.col("change") < float("inf")))
    both = change.groupBy("ticker").agg(F.collect_list(F.struct("day", "change")).alias("_all"))
    return both.select("ticker", F.col("_all.day").alias("days"), F.col("_all.change").alias("returns"))


def _grid(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Returns as (ticker, day), each ticker's scaled to at most 1, and where there are any."""
    days, counts = table.column("days").combine_chunks(), table.column("returns").combine_chunks()
    _, column = np.unique(days.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(table)), np.diff(days.offsets.to_numpy()))
    x, held = np.zeros((len(table), column.max(initial=0) + 1)), np.zeros((len(table), column.max(initial=0) + 1), bool)
    x[row, column], held[row, column] = counts.flatten().to_numpy(), True
    return x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300), held


def _rough(x: np.ndarray, held: np.ndarray, ours: np.ndarray, theirs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlations of all pairs by matrix products, and which pairs vary too little for that to be exact enough."""
    middle = np.nan_to_num(np.nanmedian(np.where(held, x, np.nan), axis=1, keepdims=True))
    x, m = np.where(held, x - middle, 0), held.astype(float)
    a, b, ma, mb = x[ours], x[theirs], m[ours], m[theirs]
    n = ma @ mb.T
    per = np.maximum(n, 1)
    sa, sb, qa, qb = a @ mb.T, ma @ b.T, a ** 2 @ mb.T, ma @ (b ** 2).T
    va, vb = qa - sa ** 2 / per, qb - sb ** 2 / per
    unsure = (va <= 1e-6 * qa) | (vb <= 1e-6 * qb)
    r = (a @ b.T - sa * sb / per) / np.sqrt(np.where(unsure, 1, va * vb))
    allowed = (n >= least) & (ours[:, None] != theirs)
    return np.where(allowed & ~unsure, r, -np.inf), allowed & unsure


def closest_in_block(table: pa.Table, k: int, least: int) -> pa.Table:
    """For each ticker of two blocks its ``k`` closest of the other one (of the same one, if both are one).

    Matrix products give a short list, in which every pair is then computed on its own.
    """
    names, own = np.array(table.column("ticker").to_pylist()), table.column("own").to_numpy()
    x, held = _grid(table)
    sides = [np.flatnonzero(own == b) for b in np.unique(own)]
    out: list[tuple] = []
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    for ours, theirs in [(sides[0], sides[0])] if low == high else [] if len(sides) < 2 else [sides, sides[::-1]]:
        rough, unsure = _rough(x, held, ours, theirs, least)
        for i, line, open_ in zip(ours, rough, unsure):
            floor = np.partition(line, -k)[-k] - 1e-6 if len(line) > k else -np.inf
            some = theirs[(np.isfinite(line) & (line >= floor)) | open_]
            shared = held[some] & held[i]
            n = np.maximum(shared.sum(1), 1)
            a, b = np.where(shared, x[i], np.nan), np.where(shared, x[some], np.nan)
            moves = (np.nanmax(a, 1) > np.nanmin(a, 1)) & (np.nanmax(b, 1) > np.nanmin(b, 1)) if len(some) else np.zeros(0, bool)
            some, n, a, b = some[moves], n[moves], a[moves], b[moves]
            a, b = (np.nan_to_num(v - (np.nansum(v, 1) / n)[:, None]) for v in (a, b))
            r = np.clip((a * b).sum(1) / np.sqrt((a ** 2).sum(1) * (b ** 2).sum(1)), -1, 1)
            place = np.round(r, 9) + 0.0
            best = np.lexsort((names[some], -place))[:k]
            out.append((np.repeat(names[i], len(best)), names[some[best]], r[best], n[best], place[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, str)] * 2 + [np.zeros(0), np.zeros(0, np.int64), np.zeros(0)]
    kinds = (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.float64())
    return pa.table({n: pa.array(c.tolist(), t) for n, c, t in zip(("ticker", "peer", "correlation", "days", "place"), columns, kinds)})


def closest_peers(returns: DataFrame, k: int, least: int, block: int = BLOCK) -> DataFrame:
    """``ticker, rank, peer, correlation, days``: the ``k`` tickers whose returns correlate most with each one's.

    Only days on which both have a return count; pairs with fewer than ``least`` of them are left out, and
    pairs in which one side never changes.  Correlations that agree to 9 decimals are ordered by name.
    Tickers are dealt over blocks and each two blocks meet in one task, so all pairs are looked at, but only
    ``k`` rows of a ticker leave a task.
    """
    blocks = -(-returns.count() // block) or 1
    dealt = returns.withColumn("own", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other")).drop("_other")
    found = met.groupBy("low", "high").applyInArrow(lambda t: closest_in_block(t, k, least), _PEERS)
    order = Window.partitionBy("ticker").orderBy(F.desc("place"), "peer")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("ticker", "rank", "peer", "correlation", "days")


def correlated_peers(spark: SparkSession, folder: str, version: str = "0.1.0", k: int = 10, least: int = 20) -> DataFrame:
    """For each ticker, the others whose daily returns moved most closely with its own, found among all pairs.

    Of several bars for one day the last written counts.
    """
    configure(spark)
    bars = stored.at_midnight(stored.of_version(Tables(spark, folder).daily_bars, stored.DAILY_BARS, version))
    bars = bars.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    closes = bars.groupBy("ticker", F.to_date("timestamp").alias("day")).agg(
        F.max_by("close", F.struct("created_at", "row_idx", "close")).alias("close"))
    return closest_peers(daily_returns(closes), k, least)


CORRELATED_PEERS_SQL = """
WITH c AS (
  SELECT ticker, CAST(timestamp AS DATE) AS d, close FROM daily_bars
  WHERE dataset_name = 'eq-daily-ohlc' AND dataset_version = '0.1.0' AND isfinite(close) AND close > 0
    AND timestamp = CAST(CAST(timestamp AS DATE) AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY ticker, timestamp ORDER BY created_at DESC, row_idx DESC, close DESC) = 1),
r AS (SELECT a.ticker, a.d, a.close / b.close - 1 AS r FROM c a JOIN c b ON b.ticker = a.ticker AND b.d = a.d - 1),
p AS (SELECT x.ticker, y.ticker AS peer, corr(x.r, y.r) AS correlation, count(*) AS days
      FROM r x JOIN r y ON x.d = y.d AND x.ticker <> y.ticker GROUP BY 1, 2
      HAVING count(*) >= 20 AND min(x.r) < max(x.r) AND min(y.r) < max(y.r)),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) AS rank FROM p)
SELECT ticker, rank, peer, correlation, days FROM n WHERE rank <= 10
"""
