"""What to backfill: missing instants as ranges, and how often callers asked for them.

Both questions are running sums along a dataset's time line, so ranges are never expanded to instants and
no dataset has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timefns as tf
from tidemark.operators import summaries
from tidemark.operators.running import running
from tidemark.plans.quality_jobs import REQUEST_OUTCOMES_SQL, classify_requests
from tidemark.plans.read_jobs import catalog_grid_sql, missing_timestamps
from tidemark.session import configure
from tidemark.sources import stored
from tidemark.sources.tables import Tables

KEY = ["dataset_name", "dataset_version"]


def missing_runs(grids: DataFrame, stored_at: DataFrame) -> DataFrame:
    """The longest runs of neighbouring grid instants without a stored row, as ranges.

    All missing instants between two stored ones have seen the same number of stored ones, which names their run.
    """
    there = stored_at.select(*KEY, "timestamp").distinct().withColumn("_there", F.lit(1))
    marked = grids.join(there, [*KEY, "timestamp"], "left")
    runs = running(marked, KEY, "timestamp", {"_run": "_there"})
    return (runs.where(F.col("_there").isNull()).groupBy(*KEY, "_run")
            .agg(F.min("timestamp").alias("range_start"), F.max("timestamp").alias("range_end"), F.count(F.lit(1)).alias("instants")).drop("_run"))


def missing_ranges(spark: SparkSession, folder: str, start="2024-01-01 00:00", end="2024-06-30 00:00") -> DataFrame:
    """For each declared dataset, the fewest ranges that cover its missing instants and no stored ones."""
    configure(spark)
    t = Tables(spark, folder)
    grids = summaries.catalog_grids(spark, t.dataset_catalog, start, end, t.market_closures, t.custom_sessions, clamp_to_start_date=True)
    return missing_runs(grids, stored.stored_instants(t.daily_bars, t.series_rows))


def steps_of(ranges: DataFrame, out: str) -> DataFrame:
    """``KEY, timestamp, out``: one more at the start of each range, one less right after its end."""
    after = F.struct(tf.from_epoch_micros(tf.epoch_micros("end_ts") + 1).alias("timestamp"), F.lit(-1).alias(out))
    both = F.array(F.struct(F.col("start_ts").alias("timestamp"), F.lit(1).alias(out)), after)
    return ranges.select(*[c for c in ranges.columns if c not in ("start_ts", "end_ts")], F.inline(both))


def count_ranges(instants: DataFrame, ranges: DataFrame) -> DataFrame:
    """``KEY, timestamp, requests, callers`` of each instant that some range covers, both ends included.

    ``ranges`` has ``KEY``, ``caller``, ``start_ts`` and ``end_ts``.  Ranges of one caller are merged before
    callers are counted: a caller counts from where its own running sum leaves 0 until it is back at 0.
    """
    ranges = ranges.where("start_ts <= end_ts").select(*KEY, "caller", "start_ts", "end_ts")
    asked = steps_of(ranges.drop("caller"), "requests").groupBy(*KEY, "timestamp").agg(F.sum("requests").alias("requests"))
    own = steps_of(ranges.where("caller is not null"), "_step").groupBy(*KEY, "caller", "timestamp").agg(F.sum("_step").alias("_step"))
    own = running(own, [*KEY, "caller"], "timestamp", {"_open": "_step"})
    change = (F.col("_open") > 0).cast("int") - (F.col("_open") - F.col("_step") > 0).cast("int")
    calling = own.groupBy(*KEY, "timestamp").agg(F.sum(change).alias("callers"))
    marks = (asked.unionByName(calling, allowMissingColumns=True)
             .unionByName(instants.select(*KEY, "timestamp", F.lit(True).alias("_asked")), allowMissingColumns=True))
    totals = running(marks.withColumnsRenamed({"requests": "_r", "callers": "_c"}), KEY, "timestamp", {"requests": "_r", "callers": "_c"})
    return totals.where("_asked and requests > 0").select(*KEY, "timestamp", "requests", "callers")


def requested_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For every missing instant of a declared dataset that accepted requests asked for: how many did, and from how many callers."""
    configure(spark)
    t = Tables(spark, folder)
    accepted = classify_requests(t.build_requests, t.dataset_catalog).where((F.col("verdict") == "ok") & F.col("action").isin("build", "read"))
    return count_ranges(missing_timestamps(spark, folder), accepted.withColumn("dataset_version", F.col("version")))


# DuckDB statements of the same results, used as tests of the Spark plans.

_MISSING = "WITH" + catalog_grid_sql(True) + """,
m AS (SELECT g.name, g.version, g.t, st."timestamp" IS NULL AS gone,
        count(st."timestamp") OVER (PARTITION BY g.name, g.version ORDER BY g.t) AS run
      FROM g LEFT JOIN (SELECT DISTINCT * FROM st) st ON st.dataset_name = g.name AND st.dataset_version = g.version AND st."timestamp" = g.t)
"""

MISSING_RANGES_SQL = _MISSING + """
SELECT name AS dataset_name, version AS dataset_version, min(t) AS range_start, max(t) AS range_end, count(*) AS instants
FROM m WHERE gone GROUP BY name, version, run
"""

REQUESTED_GAPS_SQL = _MISSING + f""",
o AS ({REQUEST_OUTCOMES_SQL}),
r AS (SELECT b.dataset_name AS name, trim(b.dataset_version) AS version, b.request_id, b.caller, o.start_ts, o.end_ts
      FROM build_requests b JOIN o USING (request_id) WHERE o.verdict = 'ok' AND b.action IN ('build', 'read'))
SELECT m.name AS dataset_name, m.version AS dataset_version, m.t AS "timestamp", count(*) AS requests,
       count(DISTINCT r.caller) AS callers
FROM m JOIN r ON r.name = m.name AND r.version = m.version AND m.t BETWEEN r.start_ts AND r.end_ts
WHERE m.gone GROUP BY 1, 2, 3
"""
