"""Jobs on when stored rows were written: what was known at an instant, and deletes applied again in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import payloads as pl
from tidemark.functions import timefns as tf
from tidemark.plans.backfill import Definition
from tidemark.plans.quality_jobs import KEY, REQUEST_OUTCOMES_SQL, classify_requests
from tidemark.plans.record_jobs import IMPORT_STORED_RECORDS_SQL
from tidemark.session import bounded_broadcast, configure, fresh_path, work_dir
from tidemark.sources import stored
from tidemark.sources.tables import Tables


def known_rows(rows: DataFrame, key: str, values: list[str], start, end) -> DataFrame:
    """``timestamp, key, known``: at each midnight of ``[start, end]`` the newest row of each key that had been written by then.

    ``known`` holds ``timestamp, created_at, id`` and the values.  Of rows for the same instant the last written counts.
    Rows are first reduced to the best one for each midnight at which rows become known, so the ordered step
    has at most one row for each key and midnight, however often rows were rewritten.
    """
    written = tf.day_start("created_at")
    written = F.when(F.col("created_at") > written, tf.add_days(written, 1)).otherwise(written)
    since = F.greatest(written, F.col("timestamp"), tf.ts_lit(start))
    best = (rows.withColumn("_since", since).where(F.col("_since") <= tf.ts_lit(end)).groupBy(key, "_since")
            .agg(F.max(F.struct("timestamp", "created_at", "id", *values)).alias("_best")))
    order = Window.partitionBy(key).orderBy("_since")
    until = F.coalesce(tf.add_days(F.lead("_since").over(order), -1), tf.ts_lit(end))
    steps = best.select(key, "_since", until.alias("_until"), F.max("_best").over(order).alias("known"))
    return steps.select(F.explode(F.sequence("_since", "_until", F.expr("INTERVAL 1 DAY"))).alias("timestamp"), key, "known")


def point_in_time_closes(spark: SparkSession, folder: str, name: str = "eq-close", version: str = "0.1.0",
                         start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Every ticker's newest close at each midnight, among the rows that had been written by then.

    A backtest on these closes cannot see later corrections or days that were filled afterwards: until a day is
    written, the close before it stands in.
    """
    configure(spark)
    t = Tables(spark, folder)
    d = Definition.from_row(stored.definition(t.dataset_catalog, name, version))
    rows = pl.decode_fields(pl.valid_records(t.series_rows, t.dataset_catalog, name, version), list(d.fields))
    rows = stored.at_midnight(rows).where(F.col("timestamp") >= tf.ts_lit(d.start_date))
    found = known_rows(rows, "ticker", ["close"], max(tf.to_datetime(start), d.start_date), end)
    return found.select("timestamp", "ticker", F.col("known.timestamp").alias("close_timestamp"), "known.close")


def deleted_instants(log: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored instants that a log of deletes removes: ``dataset_name, dataset_version, timestamp, created_at, rows, request``.

    ``log`` has the dataset, ``start_ts``, ``end_ts``, ``received_at`` and ``request_id`` of each delete.  ``request`` is the
    first one that applies.  Rows are counted by instant and write time before they meet the log, and both meet
    by day: a range is cut to the days that its dataset has.
    """
    counted = rows.groupBy(*KEY, "timestamp", "created_at").agg(F.count(F.lit(1)).alias("rows"))
    spans = counted.groupBy(*KEY).agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    cut = log.join(bounded_broadcast(spans), KEY).withColumn("_lo", F.greatest("_lo", "start_ts")).withColumn("_hi", F.least("_hi", "end_ts"))
    days = F.sequence(tf.day_start("_lo"), tf.day_start("_hi"), F.expr("INTERVAL 1 DAY"))
    by_day = cut.where(F.col("_lo") <= F.col("_hi")).select(*KEY, "start_ts", "end_ts", "received_at", "request_id", F.explode(days).alias("_day"))
    applies = F.col("timestamp").between(F.col("start_ts"), F.col("end_ts")) & (F.col("created_at") <= F.col("received_at"))
    return (counted.withColumn("_day", tf.day_start("timestamp")).join(by_day, [*KEY, "_day"]).where(applies)
            .groupBy(*KEY, "timestamp", "created_at", "rows").agg(F.min(F.struct("received_at", "request_id")).alias("_first"))
            .select(*KEY, "timestamp", "created_at", "rows", F.col("_first.request_id").alias("request")))


def replay_deletes(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Apply the accepted delete requests to restored tables again, in order; one row per request with what it removed.

    A request removes the rows of its range that had been written when it arrived.  The tables without the removed
    rows are written to ``out_root``; the restored ones stay as they are, so a job that dies has changed nothing.
    """
    configure(spark)
    work_dir(spark)
    t, out_root = Tables(spark, folder), out_root or fresh_path(spark, "replayed")
    log = (classify_requests(t.build_requests, t.dataset_catalog).where((F.col("action") == "delete") & (F.col("verdict") == "ok"))
           .drop("dataset_version").withColumnRenamed("version", "dataset_version")
           .select("request_id", *KEY, "start_ts", "end_ts", "received_at"))
    tables = {"daily_bars": t.daily_bars, "series_rows": t.series_rows}
    where = [*KEY, "timestamp", "created_at"]
    gone = deleted_instants(log, tables["daily_bars"].select(*where).unionByName(tables["series_rows"].select(*where))).checkpoint()
    for name, table in tables.items():
        table.join(gone.select(*where), where, "left_anti").select(*table.columns).write.parquet(f"{out_root}/{name}.parquet")
    removed = gone.groupBy(F.col("request").alias("request_id")).agg(
        F.sum("rows").alias("rows_deleted"), F.min("timestamp").alias("start"), F.max("timestamp").alias("end"))
    return log.select("request_id").join(removed, "request_id", "left").withColumn("rows_deleted", F.coalesce("rows_deleted", F.lit(0).cast("bigint")))


# DuckDB statements of the same results, used as tests of the Spark plans.

POINT_IN_TIME_CLOSES_SQL = f"""
WITH i AS ({IMPORT_STORED_RECORDS_SQL}),
s AS (SELECT r.id, r.created_at, r."timestamp" AS t, json_extract_string(r.data, '$.ticker') AS ticker, CAST(json_extract(r.data, '$.close') AS DOUBLE) AS close
      FROM series_rows r JOIN i USING (id) WHERE i.error IS NULL AND r.dataset_name = 'eq-close' AND r.dataset_version = '0.1.0'
        AND r."timestamp" = CAST(CAST(r."timestamp" AS DATE) AS TIMESTAMP) AND r."timestamp" >= TIMESTAMP '2024-01-01'),
g AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS g)
SELECT g AS "timestamp", ticker, max(t) AS close_timestamp, arg_max(close, (t, created_at, id)) AS close
FROM g JOIN s ON s.t <= g AND s.created_at <= g GROUP BY 1, 2
"""

REPLAY_DELETES_SQL = f"""
WITH o AS ({REQUEST_OUTCOMES_SQL}),
l AS (SELECT q.request_id, q.received_at, q.dataset_name AS n, trim(q.dataset_version) AS v, o.start_ts, o.end_ts
      FROM build_requests q JOIN o USING (request_id) WHERE q.action = 'delete' AND o.verdict = 'ok'),
s AS (SELECT row_number() OVER () AS i, * FROM (SELECT dataset_name, dataset_version, "timestamp" AS t, created_at FROM daily_bars
      UNION ALL SELECT dataset_name, dataset_version, "timestamp", created_at FROM series_rows)),
h AS (SELECT i, t, arg_min(request_id, (received_at, request_id)) AS request_id
      FROM s JOIN l ON n = dataset_name AND v = dataset_version AND t BETWEEN start_ts AND end_ts AND created_at <= received_at GROUP BY 1, 2)
SELECT l.request_id, count(h.i) AS rows_deleted, min(h.t) AS start, max(h.t) AS "end" FROM l LEFT JOIN h USING (request_id) GROUP BY 1
"""
