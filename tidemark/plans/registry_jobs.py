"""Registry jobs over the dataset definitions and their dependency links.

Reachability, build levels and required ranges are fixpoints over the link
graph.  Each is computed by repeated joins of a small frame with the links
until it stops changing; the number of rounds is bounded by the number of
declared datasets, and nothing is gathered on the driver but a row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions import timefns as tf
from tidemark.session import configure, work_dir
from tidemark.sources import stored
from tidemark.sources.tables import Tables

NODE = ["name", "version"]
STEP_ORDER = {"1s": 1, "1m": 2, "1h": 3, "1d": 4}


def reachable(links: DataFrame, max_rounds: int) -> DataFrame:
    """``(name, version, dep_name, dep_version)`` for every dataset reachable through one or more links."""
    edges = links.select(*NODE, "dep_name", "dep_version").distinct()
    reach = edges.checkpoint()
    size = reach.count()
    for _ in range(max_rounds):
        step = (reach.alias("r").join(edges.alias("e"), (F.col("r.dep_name") == F.col("e.name"))
                                      & (F.col("r.dep_version") == F.col("e.version")))
                .select("r.name", "r.version", "e.dep_name", "e.dep_version"))
        reach = reach.unionByName(step).distinct().checkpoint()
        grown = reach.count()
        if grown == size:
            break
        size = grown
    return reach


def registry_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of the registry rules, each ``(name, version, rule, dep_name)`` once."""
    configure(spark)
    t = Tables(spark, folder)
    return check_registry(spark, t.dataset_catalog, t.dataset_links, t.custom_sessions)


def check_registry(spark: SparkSession, catalog: DataFrame, links: DataFrame, sessions: DataFrame) -> DataFrame:
    """Violations of the registry rules in a definitions table, its links and the user calendars."""
    work_dir(spark)
    defs = catalog.dropDuplicates(NODE)
    links = links.select(*NODE, "dep_name", "dep_version", "lookback").distinct()
    n_defs = defs.count()
    dep_defs = defs.select(F.col("name").alias("dep_name"), F.col("version").alias("dep_version"),
                           F.col("granularity").alias("dep_granularity"), F.col("start_date").alias("dep_start"))
    joined = (links.join(dep_defs, ["dep_name", "dep_version"], "left")
              .join(defs.select(*NODE, "granularity", "start_date"), NODE, "left"))
    order = F.create_map(*[x for k, v in STEP_ORDER.items() for x in (F.lit(k), F.lit(v))])
    unknown_dep = joined.where(F.col("dep_granularity").isNull() & F.col("dep_start").isNull())
    finer = joined.where(order[F.col("granularity")] < order[F.col("dep_granularity")])
    starts = joined.where(F.col("start_date") < F.col("dep_start"))
    bad_lb = joined.where(tf.lookback_kind_col("lookback") == "invalid")
    reach = reachable(links, n_defs + 1)
    cycles = (reach.where((F.col("name") == F.col("dep_name")) & (F.col("version") == F.col("dep_version")))
              .select(*NODE).distinct())
    known_cals = (sessions.select("calendar").distinct()
                  .unionByName(spark.createDataFrame([(c,) for c in cal.BUILTIN_CALENDARS], "calendar string")))
    unknown_cal = defs.join(known_cals, "calendar", "left_anti")
    bad_gran = defs.where(~F.col("granularity").isin(*tf.GRANULARITIES))
    null_dep = F.lit(None).cast("string").alias("dep_name")
    parts = [
        unknown_dep.select(*NODE, F.lit("unknown_dependency").alias("rule"), "dep_name"),
        cycles.select(*NODE, F.lit("cycle").alias("rule"), null_dep),
        finer.select(*NODE, F.lit("finer_than_dependency").alias("rule"), "dep_name"),
        starts.select(*NODE, F.lit("starts_before_dependency").alias("rule"), "dep_name"),
        bad_lb.select(*NODE, F.lit("bad_lookback").alias("rule"), "dep_name"),
        unknown_cal.select(*NODE, F.lit("unknown_calendar").alias("rule"), null_dep),
        bad_gran.select(*NODE, F.lit("bad_granularity").alias("rule"), null_dep),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def dependency_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Build level of each declared dataset: 0 without links, else one more than its deepest dependency.

    A level is assigned once every dependency has one; datasets on a cycle,
    or depending on an undeclared dataset or a cycle, never get one (null).
    """
    configure(spark)
    work_dir(spark)
    t = Tables(spark, folder)
    return build_levels(t.dataset_catalog, t.dataset_links)


def build_levels(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """``name, version, level`` of every declared dataset (see :func:`dependency_levels`)."""
    work_dir(catalog.sparkSession)
    defs = catalog.dropDuplicates(NODE).select(*NODE)
    edges = links.select(*NODE, "dep_name", "dep_version").distinct()
    n_defs = defs.count()
    levels = defs.join(edges.select(*NODE).distinct(), NODE, "left_anti").withColumn("level", F.lit(0))
    size = levels.count()
    for _ in range(n_defs):
        lv = levels.select(F.col("name").alias("dep_name"), F.col("version").alias("dep_version"),
                           F.col("level").alias("_dl"))
        per = (edges.join(lv, ["dep_name", "dep_version"], "left")
               .groupBy(*NODE).agg(F.count(F.lit(1)).alias("_n"), F.count("_dl").alias("_known"),
                                   F.max("_dl").alias("_max")))
        ready = (per.where(F.col("_n") == F.col("_known")).join(defs, NODE, "left_semi")
                 .select(*NODE, (F.col("_max") + 1).alias("level")))
        levels = levels.unionByName(ready.join(levels, NODE, "left_anti")).checkpoint()
        grown = levels.count()
        if grown == size:
            break
        size = grown
    return defs.join(levels, NODE, "left").select(*NODE, F.col("level").cast("int").alias("level"))


def required_ranges(spark: SparkSession, folder: str, name: str = "eq-signal", version: str = "0.1.0",
                    start="2024-01-10", end="2024-01-20") -> DataFrame:
    """The range each dataset in a target's dependency closure must cover before the target can be built.

    A dependency reached with lookback ``N`` units needs ``[s - (N - 1) units, e]``
    of its dependent's ``[s, e]``, raised to its own start date; several paths
    take the smallest start and the largest end.
    """
    configure(spark)
    work_dir(spark)
    t = Tables(spark, folder)
    return closure_ranges(spark, t.dataset_catalog, t.dataset_links, name, version, start, end)


def closure_ranges(spark: SparkSession, catalog: DataFrame, links: DataFrame, name: str, version: str,
                   start, end) -> DataFrame:
    """``name, version, range_start, range_end`` of every dataset a target needs (see :func:`required_ranges`)."""
    work_dir(spark)
    d = stored.definition(catalog, name, version)
    start, end = tf.to_datetime(start), tf.to_datetime(end)
    lo = max(start, tf.to_datetime(d["start_date"]))
    if end < tf.to_datetime(d["start_date"]):
        raise ValueError(f"{name} {version} starts on {d['start_date']}; the range ends on {end}")
    defs = catalog.dropDuplicates(NODE)
    n_defs = defs.count()
    starts = defs.select(F.col("name").alias("dep_name"), F.col("version").alias("dep_version"),
                         F.col("start_date").cast("timestamp_ntz").alias("_dep_start"))
    edges = (links.select(*NODE, "dep_name", "dep_version", "lookback").distinct()
             .join(starts, ["dep_name", "dep_version"])
             .withColumn("_off", tf.lookback_offset_col("lookback")))
    ranges = spark.createDataFrame([(name, version, lo, end)],
                                   "name string, version string, range_start timestamp_ntz, range_end timestamp_ntz")
    for _ in range(n_defs + 1):
        pushed = (ranges.join(edges, NODE)
                  .select(F.col("dep_name").alias("name"), F.col("dep_version").alias("version"),
                          F.greatest(tf.add_seconds("range_start", -F.coalesce("_off", F.lit(0))),
                                     F.col("_dep_start")).alias("range_start"),
                          F.col("range_end")))
        merged = (ranges.unionByName(pushed).groupBy(*NODE)
                  .agg(F.min("range_start").alias("range_start"), F.max("range_end").alias("range_end"))
                  .checkpoint())
        old = ranges.select(*NODE, F.col("range_start").alias("_s"), F.col("range_end").alias("_e"))
        changed = (merged.join(old, NODE, "left")
                   .where(F.col("_s").isNull() | (F.col("range_start") < F.col("_s"))
                          | (F.col("range_end") > F.col("_e"))).count())
        ranges = merged
        if changed == 0:
            bad = ranges.join(edges.where(F.col("_off").isNull()), NODE).select(*NODE, "lookback").first()
            if bad is not None:
                raise ValueError(f"{bad['name']} {bad['version']}: invalid lookback {bad['lookback']!r}")
            return ranges
    raise ValueError(f"the ranges that {name} {version} needs do not settle: its links form a cycle")


# DuckDB statements of the same results, used as tests of the Spark plans.

DEPENDENCY_LEVELS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT name, version FROM dataset_catalog),
l AS (SELECT DISTINCT name, version, dep_name, dep_version FROM dataset_links),
lv(name, version, level) AS (
  SELECT name, version, 0 FROM c WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.name = c.name AND l.version = c.version)
  UNION
  SELECT l.name, l.version, lv.level + 1 FROM l JOIN lv ON l.dep_name = lv.name AND l.dep_version = lv.version
  WHERE lv.level < 50),
best AS (SELECT name, version, max(level) AS level FROM lv GROUP BY 1, 2),
ok AS (SELECT c.name, c.version FROM c WHERE NOT EXISTS (
         SELECT 1 FROM l WHERE l.name = c.name AND l.version = c.version
           AND NOT EXISTS (SELECT 1 FROM best b WHERE b.name = l.dep_name AND b.version = l.dep_version)))
SELECT c.name, c.version, CAST(CASE WHEN ok.name IS NOT NULL THEN b.level END AS INTEGER) AS level
FROM c LEFT JOIN best b USING (name, version) LEFT JOIN ok USING (name, version)
"""

REQUIRED_RANGES_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT name, version, start_date FROM dataset_catalog),
l AS (SELECT DISTINCT name, version, dep_name, dep_version,
        CASE WHEN lookback IS NULL THEN 0 ELSE (CAST(regexp_extract(lookback, '^([0-9]+)', 1) AS BIGINT) - 1)
             * CASE right(lookback, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END END AS off
      FROM dataset_links),
r(name, version, s, e, depth) AS (
  SELECT name, version, greatest(TIMESTAMP '2024-01-10', CAST(start_date AS TIMESTAMP)), TIMESTAMP '2024-01-20', 0
  FROM c WHERE name = 'eq-signal' AND version = '0.1.0'
  UNION ALL
  SELECT l.dep_name, l.dep_version, greatest(r.s - to_seconds(l.off), CAST(c.start_date AS TIMESTAMP)), r.e, r.depth + 1
  FROM r JOIN l ON l.name = r.name AND l.version = r.version
  JOIN c ON c.name = l.dep_name AND c.version = l.dep_version WHERE r.depth < 50)
SELECT name, version, min(s) AS range_start, max(e) AS range_end FROM r GROUP BY 1, 2
"""
