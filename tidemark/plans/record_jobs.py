"""Stored-record jobs: strict payload validation, import into typed tables, decoding,
key profiles, typed appends and export back to the record layout.

A stored record keeps its payload as JSON object text.  Checks run inside the
JVM on the parsed text; the definitions table is broadcast to the records, so
validating the whole record table is one map-only pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions import payloads as pl
from tidemark.operators.shapes import number_within
from tidemark.session import bounded_broadcast, configure, fresh_path, work_dir
from tidemark.sources import stored
from tidemark.sources.tables import Tables

RECORD_KEY = ["id", "dataset_name", "dataset_version", "timestamp"]


def classify_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``id, dataset_name, dataset_version, timestamp, created_at, error, field`` for every record."""
    return pl.check_records(records, catalog).select(*RECORD_KEY, "created_at", "error", "field")


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation among the payloads of declared datasets; an empty result allows the write."""
    configure(spark)
    t = Tables(spark, folder)
    checked = classify_records(t.series_rows, t.dataset_catalog)
    return (checked.where(F.col("error").isNotNull() & (F.col("error") != "undeclared_dataset"))
            .select("id", "error", "field"))


def import_records(records: DataFrame, catalog: DataFrame, out_root: str) -> DataFrame:
    """Load stored records into one typed table per declared dataset version and quarantine bad rows.

    The records are classified once and written, partitioned by dataset, to
    ``<out_root>/checked``; every later step reads that table, so a lost
    executor never reclassifies.  Outputs: ``<out_root>/quarantine`` for rows
    with an error and ``<out_root>/typed/<name>/<version>`` with one column
    per declared field plus ``timestamp`` and ``created_at``.  Each typed
    table reads only its own dataset's partition; the loop runs over the
    definitions table (one write per declared dataset), not over data.
    """
    spark = records.sparkSession
    staged = f"{out_root}/checked"
    classified = pl.check_records(records, catalog).drop("payload", "fields")
    classified.write.mode("errorifexists").partitionBy("dataset_name", "dataset_version").parquet(staged)
    # Read back with the written schema, so partition values such as a version keep their text.
    checked = spark.read.schema(classified.schema).parquet(staged)
    (checked.where(F.col("error").isNotNull())
     .select(*RECORD_KEY, "created_at", "data", "error", "field")
     .write.mode("errorifexists").parquet(f"{out_root}/quarantine"))
    for d in catalog.dropDuplicates(["name", "version"]).collect():
        fields = [(f["name"], f["type"]) for f in d["fields"]]
        own = checked.where((F.col("dataset_name") == d["name"]) & (F.col("dataset_version") == d["version"])
                            & F.col("error").isNull())
        typed = pl.decode_fields(pl.with_parsed(own), fields).select(
            "id", "timestamp", *[n for n, _ in fields], "created_at")
        typed.write.mode("errorifexists").parquet(f"{out_root}/typed/{d['name']}/{d['version']}")
    return checked.select(*RECORD_KEY, "error", "field")


def import_stored_records(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Import the record table into typed per-dataset tables; one row per record with its error."""
    configure(spark)
    t = Tables(spark, folder)
    out_root = out_root or fresh_path(spark, "import")
    return import_records(t.series_rows, t.dataset_catalog, out_root)


def removal_reasons(records: DataFrame, catalog: DataFrame, closures: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``reason``: why no correct build would have left this record, or null.

    The first that applies: ``undeclared``, ``before_start``, ``closed`` (the calendar is not open then),
    ``bad_payload``, or ``copy`` (the same text was written for that instant before).  Equal rows written
    together stay, since a cross-section may repeat a row.
    """
    defs = bounded_broadcast(catalog.dropDuplicates(["name", "version"]).select(
        F.col("name").alias("dataset_name"), F.col("version").alias("dataset_version"), "calendar", F.col("start_date").cast("timestamp_ntz").alias("_start")))
    same = ["dataset_name", "dataset_version", "timestamp", "data"]
    # Only texts written more than once take part in the join; written down first, so that Spark can split one with very many copies.
    repeated = (records.groupBy(*same).agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
                .where("_first < _last").drop("_last").checkpoint())
    checked = pl.check_records(records, catalog).drop("payload", "fields", "field").join(defs, ["dataset_name", "dataset_version"], "left")
    checked = cal.with_open_flag(checked, closures, sessions).join(repeated, same, "left")
    reason = (F.when(F.col("error") == "undeclared_dataset", "undeclared")
              .when(F.col("timestamp") < F.col("_start"), "before_start")
              .when(~F.col("is_open"), "closed")
              .when(F.col("error").isNotNull(), "bad_payload")
              .when(F.col("created_at") > F.col("_first"), "copy"))
    return checked.select(*records.columns, reason.alias("reason"))


def clean_records(records: DataFrame, catalog: DataFrame, closures: DataFrame, sessions: DataFrame, out_root: str) -> DataFrame:
    """Write the records worth keeping to ``<out_root>/records`` and the others, with their reason, to ``<out_root>/quarantine``.

    Returns the quarantine.  The given records are only read, so a failed job leaves them as they were.
    """
    work_dir(records.sparkSession)
    judged = removal_reasons(records, catalog, closures, sessions).checkpoint()
    judged.where("reason is null").drop("reason").write.mode("errorifexists").parquet(f"{out_root}/records")
    judged.where("reason is not null").write.mode("errorifexists").parquet(f"{out_root}/quarantine")
    return records.sparkSession.read.schema(judged.schema).parquet(f"{out_root}/quarantine")


def clean_stored_records(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Clean the record table; one row per removed record with its reason."""
    configure(spark)
    t = Tables(spark, folder)
    removed = clean_records(t.series_rows, t.dataset_catalog, t.market_closures, t.custom_sessions, out_root or fresh_path(spark, "cleaned"))
    return removed.select("id", "reason")


def json_payload(spark: SparkSession, folder: str, name: str = "sig-mixed", version: str = "2.0.0") -> DataFrame:
    """Valid payloads of a dataset decoded into one typed column per declared field."""
    configure(spark)
    t = Tables(spark, folder)
    fields = pl.declared_fields(t.dataset_catalog, name, version)
    valid = pl.valid_records(t.series_rows, t.dataset_catalog, name, version)
    return pl.decode_fields(valid, fields).select("id", "timestamp", *[n for n, _ in fields])


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset version, each top-level payload key and JSON value type with its row count.

    A payload that is not a JSON object counts once under key null with type
    ``invalid``.  The count is a partial aggregate, so the record table is
    reduced before the shuffle.
    """
    configure(spark)
    records = Tables(spark, folder).series_rows
    parsed = (pl.with_parsed(records.select("dataset_name", "dataset_version", "data"), raw=True)
              .withColumnRenamed("payload", "m").withColumnRenamed("_raw", "r"))
    entries = parsed.select(
        "dataset_name", "dataset_version",
        F.when(F.col("m").isNull(), F.array(F.struct(F.lit(None).cast("string").alias("key"),
                                                     F.lit("invalid").alias("json_type"))))
        .otherwise(F.transform(F.map_keys("m"), lambda k: F.struct(
            k.alias("key"), pl.json_type_of(F.element_at("m", k), F.element_at("r", k)).alias("json_type"))))
        .alias("e"))
    return (entries.select("dataset_name", "dataset_version", F.explode("e").alias("e"))
            .groupBy("dataset_name", "dataset_version", F.col("e.key").alias("key"),
                     F.col("e.json_type").alias("json_type"))
            .agg(F.count(F.lit(1)).alias("rows")))


def close_rows(records: DataFrame, catalog: DataFrame, name: str, version: str) -> DataFrame:
    """Valid close records of one dataset as typed rows, ``row_idx`` numbering each instant's rows by id."""
    valid = pl.valid_records(records, catalog, name, version)
    typed = pl.decode_fields(valid, [("ticker", "str"), ("close", "float")]).select(
        "id", "timestamp", "ticker", "close", "created_at")
    return number_within(typed, "timestamp", ["id"], "row_idx").select(
        "timestamp", "row_idx", "ticker", "close", "created_at")


def append_typed(rows: DataFrame, table_path: str) -> int:
    """Append ``rows`` to the typed table at ``table_path`` in one write, without upsert.

    An empty input writes nothing.  Returns 1 when a write happened, else 0.
    """
    if rows.isEmpty():
        return 0
    rows.write.mode("append").parquet(table_path)
    return 1


def append_rows(spark: SparkSession, folder: str, table_path: str | None = None,
                name: str = "eq-close", version: str = "0.1.0") -> DataFrame:
    """Append validated close rows parsed from stored records to a typed table; returns the table."""
    configure(spark)
    t = Tables(spark, folder)
    table_path = table_path or fresh_path(spark, "typed-close")
    rows = close_rows(t.series_rows, t.dataset_catalog, name, version)
    append_typed(rows, table_path)
    return stored.read_or_empty(spark, table_path, rows.schema)


def export_records(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)``: typed bars in the stored-record layout, and bars with a non-finite price.

    The payload has exactly the keys ticker, open, high, low and close; the
    JSON writer prints doubles in their shortest form, so reading it back with
    the declared schema gives the same values.
    """
    prices = ["open", "high", "low", "close"]
    finite = None
    for p in prices:
        ok = ~F.isnan(p) & (F.abs(F.col(p)) != F.lit(float("inf")))
        finite = ok if finite is None else finite & ok
    keep = ["dataset_name", "dataset_version", "timestamp", "created_at", "row_idx"]
    records = bars.where(finite).select(*keep, pl.encode_payload(["ticker", *prices]).alias("data"))
    rejects = bars.where(~finite)
    return records, rejects


def export_stored_records(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write daily bars as stored records (and non-finite rows as rejects); returns the records."""
    configure(spark)
    bars = Tables(spark, folder).daily_bars
    out_root = out_root or fresh_path(spark, "export")
    records, rejects = export_records(bars)
    records.write.mode("errorifexists").parquet(f"{out_root}/records")
    rejects.write.mode("errorifexists").parquet(f"{out_root}/rejects")
    return spark.read.parquet(f"{out_root}/records")


# DuckDB statements of the same results, used as tests of the Spark plans.

def _check_sql() -> str:
    """Per record: its first failing rule and field, by the rules of the payload checks."""
    path = "'$.\"' || x.name || '\"'"
    fits = f"""CASE x.type
        WHEN 'str' THEN json_type(data, {path}) = 'VARCHAR'
        WHEN 'int' THEN json_type(data, {path}) IN ('BIGINT', 'UBIGINT')
             AND regexp_full_match(CAST(json_extract(data, {path}) AS VARCHAR), '-?[0-9]+')
             AND TRY_CAST(CAST(json_extract(data, {path}) AS VARCHAR) AS BIGINT) IS NOT NULL
        WHEN 'float' THEN json_type(data, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND coalesce(isfinite(TRY_CAST(CAST(json_extract(data, {path}) AS VARCHAR) AS DOUBLE)), false)
        WHEN 'bool' THEN json_type(data, {path}) = 'BOOLEAN'
        ELSE false END"""
    return f"""
f AS (SELECT DISTINCT name, version, fields FROM dataset_catalog),
j AS (SELECT s.*, f.fields, f.name IS NOT NULL AS declared,
             coalesce(json_valid(s.data) AND json_type(CASE WHEN json_valid(s.data) THEN s.data END) = 'OBJECT',
                      false) AS obj
      FROM series_rows s LEFT JOIN f ON s.dataset_name = f.name AND s.dataset_version = f.version),
j2 AS (SELECT * REPLACE (CASE WHEN obj THEN data ELSE '{{}}' END AS data) FROM j),
k AS (SELECT j2.*,
        CASE WHEN declared AND obj THEN list_min(list_filter(json_keys(data),
             lambda k: NOT list_contains(list_transform(fields, lambda x: x.name), k))) END AS extra,
        CASE WHEN declared AND obj THEN list_filter(fields, lambda x: NOT (list_contains(json_keys(data), x.name)
             AND coalesce({fits}, false)))[1] END AS bad
      FROM j2),
c AS (SELECT id, dataset_name, dataset_version, "timestamp", data, created_at,
        CASE WHEN NOT declared THEN 'undeclared_dataset' WHEN NOT obj THEN 'not_json'
             WHEN extra IS NOT NULL THEN 'unexpected_key'
             WHEN bad IS NOT NULL THEN CASE WHEN list_contains(json_keys(data), bad.name)
                                            THEN 'wrong_type' ELSE 'missing_key' END END AS error,
        CASE WHEN NOT declared OR NOT obj THEN NULL WHEN extra IS NOT NULL THEN extra ELSE bad.name END AS field
      FROM k)
"""


VALIDATE_ROWS_SQL = "WITH" + _check_sql() + """
SELECT id, error, field FROM c WHERE error IS NOT NULL AND error <> 'undeclared_dataset'
"""

IMPORT_STORED_RECORDS_SQL = "WITH" + _check_sql() + """
SELECT id, dataset_name, dataset_version, "timestamp", error, field FROM c
"""

JSON_PAYLOAD_SQL = "WITH" + _check_sql() + """
SELECT id, "timestamp", CAST(json_extract(data, '$.val1') AS BIGINT) AS val1,
       CAST(json_extract(data, '$.val2') AS DOUBLE) AS val2, json_extract_string(data, '$.val3') AS val3,
       CAST(json_extract(data, '$.val4') AS BOOLEAN) AS val4, CAST(json_extract(data, '$.val5') AS DOUBLE) AS val5
FROM c WHERE dataset_name = 'sig-mixed' AND dataset_version = '2.0.0' AND error IS NULL
"""

APPEND_ROWS_SQL = "WITH" + _check_sql() + """
SELECT "timestamp", CAST(row_number() OVER (PARTITION BY "timestamp" ORDER BY id) - 1 AS INTEGER) AS row_idx,
       json_extract_string(data, '$.ticker') AS ticker, CAST(json_extract(data, '$.close') AS DOUBLE) AS close,
       created_at
FROM c WHERE dataset_name = 'eq-close' AND dataset_version = '0.1.0' AND error IS NULL
"""

PAYLOAD_KEY_PROFILE_SQL = """
WITH j0 AS (SELECT dataset_name, dataset_version, data,
                  coalesce(json_valid(data) AND json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', false)
                  AS obj FROM series_rows),
j AS (SELECT dataset_name, dataset_version, CASE WHEN obj THEN data ELSE '{}' END AS data, obj FROM j0),
e AS (SELECT dataset_name, dataset_version, data, unnest(json_keys(data)) AS key FROM j WHERE obj),
t AS (SELECT dataset_name, dataset_version, key,
        CASE json_type(data, '$."' || key || '"')
          WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
          WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
          ELSE CASE WHEN regexp_full_match(CAST(json_extract(data, '$."' || key || '"') AS VARCHAR), '-?[0-9]+')
                    THEN 'integer' ELSE 'number' END END AS json_type FROM e
      UNION ALL SELECT dataset_name, dataset_version, NULL, 'invalid' FROM j WHERE NOT obj)
SELECT dataset_name, dataset_version, key, json_type, count(*) AS rows FROM t GROUP BY ALL
"""

CLEAN_STORED_RECORDS_SQL = "WITH" + _check_sql() + """,
w AS (SELECT c.*, d.calendar, d.start_date, min(c.created_at) OVER (PARTITION BY c.dataset_name, c.dataset_version, c."timestamp", c.data) AS first,
        c."timestamp" = CAST(CAST(c."timestamp" AS DATE) AS TIMESTAMP) AS midnight, dayofweek(c."timestamp") IN (0, 6) AS weekend,
        CAST(c."timestamp" AS DATE) IN (SELECT closed_date FROM market_closures WHERE calendar = 'nyse-daily') AS closed,
        EXISTS (SELECT 1 FROM custom_sessions s WHERE s.calendar = d.calendar AND s.session_ts = c."timestamp") AS session
      FROM c LEFT JOIN (SELECT DISTINCT name, version, calendar, start_date FROM dataset_catalog) d
        ON d.name = c.dataset_name AND d.version = c.dataset_version),
r AS (SELECT id, CASE WHEN calendar IS NULL THEN 'undeclared' WHEN "timestamp" < start_date THEN 'before_start'
        WHEN NOT CASE calendar WHEN 'everyday' THEN midnight WHEN 'weekday' THEN midnight AND NOT weekend WHEN 'always-open' THEN true
                   WHEN 'nyse-daily' THEN midnight AND NOT weekend AND NOT closed ELSE session END THEN 'closed'
        WHEN error IS NOT NULL THEN 'bad_payload' WHEN created_at > first THEN 'copy' END AS reason FROM w)
SELECT id, reason FROM r WHERE reason IS NOT NULL
"""
