"""Backfill, chain, dry run, read-through, delete and repair of stored datasets.

One backfill of one dataset version is one plan:

    calendar grid -> anti join with stored instants -> dependency gap check
    -> builder -> row numbering -> checkpoint -> validation -> one append

Only instants with no stored row are built (one row marks an instant as
built), so a rerun appends nothing and a restart after a failure appends only
what is still missing.  The computed rows are checkpointed to the shared
folder before the append, so nothing is recomputed against the changed table
and a lost executor does not rerun the builder.  A builder, dependency or
schema failure raises before the write, so a failed backfill writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions import timefns as tf
from tidemark.operators import joins, summaries
from tidemark.plans.builders import BUILDERS, BuildRequest, Definition, Sources
from tidemark.session import work_dir
from tidemark.sources import ticks as tk
from tidemark.sources.dataset_store import DatasetStore, default_created_at, row_schema
from tidemark.sources.stored import read_or_empty


class EmptyGrid(ValueError):
    """The calendar has no instant in the requested range."""


class RangeBeforeStart(ValueError):
    """The requested range ends before the dataset's start date."""


class DependencyGap(RuntimeError):
    """A dependency has no row in the window of some instant to build; ``gaps`` lists the first ``(dep_name, timestamp)``."""

    def __init__(self, message: str, gaps: list[tuple[str, dt.datetime]] | None = None):
        super().__init__(message)
        self.gaps = gaps or []


class SchemaViolation(ValueError):
    """Built rows do not match the declared fields."""


class MemoryStore:
    """A store of checkpointed DataFrames that starts empty, for dry runs.

    It reads and writes nothing on disk except Spark checkpoints, so the
    stored tables are untouched by a preview.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.tables: dict[tuple[str, str], DataFrame] = {}

    def read(self, name, version, fields, start=None, end=None, daily=True) -> DataFrame:
        df = self.tables.get((name, version))
        if df is None:
            return self.spark.createDataFrame([], row_schema(list(fields)))
        if start is not None:
            df = df.where(F.col("timestamp").between(tf.ts_lit(start), tf.ts_lit(end)))
        return df

    def append(self, name, version, rows, daily=True) -> None:
        old = self.tables.get((name, version))
        self.tables[(name, version)] = (rows if old is None else old.unionByName(rows)).checkpoint()


def load_definitions(catalog: DataFrame) -> dict[tuple[str, str], Definition]:
    """Every declared dataset version (the definitions table, bounded by the datasets declared)."""
    return {(r["name"], r["version"]): Definition.from_row(r) for r in catalog.dropDuplicates(["name", "version"])
            .collect()}


def dependency_links(links: DataFrame, name: str, version: str) -> list[tuple[str, str, int]]:
    """``(dep_name, dep_version, offset_seconds)`` of one dataset's links."""
    rows = (links.where((F.col("name") == name) & (F.col("version") == version))
            .dropDuplicates(["dep_name", "dep_version"]).collect())
    return [(r["dep_name"], r["dep_version"], tf.lookback_offset_seconds(r["lookback"])) for r in rows]


def links_by_dataset(links: DataFrame) -> dict[tuple[str, str], list[tuple[str, str, int]]]:
    """``(dep_name, dep_version, offset_seconds)`` of every dataset (the links table, bounded by the datasets declared)."""
    out: dict[tuple[str, str], list[tuple[str, str, int]]] = {}
    for r in links.dropDuplicates(["name", "version", "dep_name", "dep_version"]).orderBy("dep_name", "dep_version").collect():
        out.setdefault((r["name"], r["version"]), []).append((r["dep_name"], r["dep_version"], tf.lookback_offset_seconds(r["lookback"])))
    return out


def build_order(deps: dict[tuple[str, str], list[tuple[str, str, int]]], targets: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """The targets and all that they need, each after its dependencies; a cycle is an error."""
    done: dict[tuple[str, str], bool] = {}

    def visit(key: tuple[str, str]) -> None:
        if done.get(key) is False:
            raise ValueError(f"{key[0]} {key[1]} depends on itself")
        if key not in done:
            done[key] = False
            for name, version, _ in deps.get(key, ()):
                visit((name, version))
            del done[key]  # set again, to stand after its dependencies
            done[key] = True

    for target in targets:
        visit(target)
    return list(done)


def needed_ranges(defs: dict[tuple[str, str], Definition], deps: dict[tuple[str, str], list[tuple[str, str, int]]], target: tuple[str, str],
                  start, end) -> dict[tuple[str, str], tuple[dt.datetime, dt.datetime]]:
    """The range that each dataset must cover before the target can be built, in build order.

    A range is widened by each lookback on the way and raised to the dataset's start date; the widest over all paths counts.
    """
    start, end = tf.to_datetime(start), tf.to_datetime(end)
    if end < defs[target].start_date:
        raise RangeBeforeStart(f"{target[0]} {target[1]} starts on {defs[target].start_date:%Y-%m-%d}; range ends {end}")
    order = build_order(deps, [target])
    starts = {target: max(start, defs[target].start_date)}
    for key in reversed(order):
        for name, version, offset in deps.get(key, ()):
            lo = max(starts[key] - dt.timedelta(seconds=offset), defs[(name, version)].start_date)
            starts[(name, version)] = min(lo, starts.get((name, version), lo))
    return {key: (starts[key], end) for key in order}


def usable_rows(rows: DataFrame, fields: Iterable[tuple[str, str]]) -> DataFrame:
    """Rows without a missing value or a float that is not finite."""
    for name, kind in fields:
        rows = rows.where(F.abs(name) < float("inf") if kind == "float" else F.col(name).isNotNull())
    return rows


def check_columns(schema, fields: list[tuple[str, str]]) -> None:
    """Raise :class:`SchemaViolation` unless the columns are ``timestamp`` and the declared fields, typed."""
    expected = row_schema(fields)
    types = {f.name: f.dataType for f in expected.fields}
    got = {f.name: f.dataType for f in schema.fields}
    wanted = ["timestamp", *[n for n, _ in fields]]
    extra = sorted(set(got) - set(wanted), key=lambda s: s.encode())
    if extra:
        raise SchemaViolation(f"unexpected column {extra[0]!r}")
    for n in wanted:
        if n not in got:
            raise SchemaViolation(f"missing column {n!r}")
        if got[n] != types[n]:
            raise SchemaViolation(f"column {n!r} is {got[n].simpleString()}, declared {types[n].simpleString()}")


def typed_violations(rows: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """``timestamp, error, field`` of every built row that breaks the declared fields.

    The columns must be exactly ``timestamp`` and the declared fields with
    their declared types; each value must be present, and floats finite.
    """
    check_columns(rows.schema, fields)
    checks = []
    for n, t in fields:
        checks.append(F.when(F.col(n).isNull(), F.struct(F.lit("missing_key").alias("error"), F.lit(n).alias("field"))))
        if t == "float":
            bad = F.isnan(n) | (F.abs(F.col(n)) == F.lit(float("inf")))
            checks.append(F.when(bad, F.struct(F.lit("wrong_type").alias("error"), F.lit(n).alias("field"))))
    first = F.coalesce(*checks) if checks else F.lit(None)
    return rows.select("timestamp", first.alias("_v")).where(F.col("_v").isNotNull()).select(
        "timestamp", "_v.error", "_v.field")


def grid_for(spark: SparkSession, d: Definition, start, end, sources: Sources):
    """``(grid, anchor, step_seconds)`` of a definition over ``[start, end]``."""
    grid = cal.calendar_grid(spark, d.calendar, d.granularity, start, end, sources.closures, sources.sessions)
    anchor = cal.first_open_at_or_after(spark, tf.to_datetime(start), d.calendar, sources.closures,
                                        sources.sessions) or tf.to_datetime(start)
    step = tf.DAY_SECONDS if d.calendar in cal.MIDNIGHT_CALENDARS else tf.step_seconds(d.granularity)
    return grid, anchor, step


def finished_rows(built: DataFrame, d: Definition, created_at: dt.datetime | None = None) -> DataFrame:
    """Built rows numbered, stamped, written down and checked; :class:`SchemaViolation` quotes a few of the bad ones.

    Numbering reads the rows twice, first to find even ranges, so they are written down before: the builder runs once.
    """
    work_dir(built.sparkSession)
    check_columns(built.schema, list(d.fields))
    built = built.checkpoint()
    numbered = tk.number_tickers(built) if "ticker" in built.columns else built.withColumn("row_idx", F.lit(0))
    out = numbered.select("timestamp", "row_idx", *d.field_names,
                          F.lit(created_at or default_created_at()).cast("timestamp_ntz").alias("created_at")).checkpoint()
    bad = typed_violations(out.select("timestamp", *d.field_names), list(d.fields)).limit(5).collect()
    if bad:
        raise SchemaViolation(f"{d.name} {d.version}: {[tuple(r) for r in bad]}")
    return out


def backfill(spark: SparkSession, store, d: Definition, deps: list[tuple[Definition, int]], sources: Sources,
             start, end, builder=None, created_at: dt.datetime | None = None,
             quarantine_path: str | None = None, gap_path: str | None = None, usable_only: bool = False) -> DataFrame:
    """Build and append the rows of the instants of ``[start, end]`` that have no stored row.

    Returns the appended rows (``timestamp, row_idx, <fields>, created_at``).
    Inputs that a builder sets aside are added to the table ``quarantine_path``
    once each.  A missing dependency fails the whole fill; with ``gap_path``
    each instant is a build of its own instead: those without a dependency row
    stay missing and are listed in that table (``dep_name, timestamp``).  With
    ``usable_only`` dependency rows with missing or infinite values are not seen.
    Raises :class:`RangeBeforeStart`, :class:`EmptyGrid`,
    :class:`DependencyGap` or :class:`SchemaViolation` before any write.
    """
    work_dir(spark)
    start, end = tf.to_datetime(start), tf.to_datetime(end)
    if end < d.start_date:
        raise RangeBeforeStart(f"{d.name} {d.version} starts on {d.start_date:%Y-%m-%d}; range ends {end}")
    lo = max(start, d.start_date)
    grid, anchor, step = grid_for(spark, d, lo, end, sources)
    if grid.isEmpty():
        raise EmptyGrid(f"{d.name} {d.version}: no {d.calendar} instant in [{lo}, {end}]")
    stored_at = store.read(d.name, d.version, list(d.fields), lo, end, d.daily).select("timestamp").distinct()
    missing = grid.join(stored_at, "timestamp", "left_anti").checkpoint()
    bounds = missing.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    schema = row_schema(list(d.fields))
    if bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    req = BuildRequest(d, missing, anchor, step, bounds["lo"], bounds["hi"], sources=sources)
    gaps = []
    for dep, offset in deps:
        rows = store.read(dep.name, dep.version, list(dep.fields),
                          bounds["lo"] - dt.timedelta(seconds=offset), bounds["hi"], dep.daily)
        rows = usable_rows(rows, dep.fields) if usable_only else rows
        req.deps[dep.name] = rows
        req.offsets[dep.name] = offset
        gaps.append(joins.window_gaps(missing, rows, anchor, step, offset, bounds["hi"])
                    .select(F.lit(dep.name).alias("dep_name"), "timestamp"))
    if gaps and gap_path:
        alone = reduce(DataFrame.unionByName, gaps).checkpoint()
        alone.write.mode("overwrite").parquet(gap_path)
        req.instants = missing.join(alone, "timestamp", "left_anti")
    elif gaps:
        found = reduce(DataFrame.unionByName, gaps).orderBy("timestamp").limit(5).collect()
        if found:
            listed = ", ".join(f"{r['dep_name']} at {r['timestamp']}" for r in found)
            raise DependencyGap(f"{d.name} {d.version}: no dependency row for {listed}", [tuple(r) for r in found])
    build = builder or BUILDERS[d.builder]
    built = build(req)
    out = finished_rows(built, d, created_at)
    if req.quarantine and quarantine_path:
        # First, and safe to repeat: a job that dies before the append leaves the instants missing, so a rerun comes here again.
        aside = reduce(DataFrame.unionByName, req.quarantine).distinct()
        known = read_or_empty(spark, quarantine_path, aside.schema)
        aside.join(known, aside.columns, "left_anti").checkpoint().write.mode("append").parquet(quarantine_path)
    if not out.isEmpty():
        store.append(d.name, d.version, out, d.daily)
    return out


def backfill_chain(spark: SparkSession, store, catalog: DataFrame, links: DataFrame, name: str, version: str,
                   start, end, sources: Sources, builders=None, created_at=None,
                   quarantine_root: str | None = None) -> DataFrame:
    """Fill a dataset and every input it depends on, each over the range it needs.

    Each input's range is the target's widened by the lookbacks on the way and
    raised to its start date; an input shared by several paths is filled once
    over the widest range.  A dependency is complete before its dependents are
    built.  The order and the ranges follow from the definitions alone.  Returns the target's new rows.
    What builders set aside goes to ``<quarantine_root>/<name>/<version>``.
    """
    defs, linked = load_definitions(catalog), links_by_dataset(links)
    result = None
    for key, (lo, hi) in needed_ranges(defs, linked, (name, version), start, end).items():
        d = defs[key]
        deps = [(defs[(n, v)], off) for n, v, off in linked.get(key, ())]
        builder = (builders or {}).get(d.builder)
        aside = quarantine_root and f"{quarantine_root}/{d.name}/{d.version}"
        result = backfill(spark, store, d, deps, sources, lo, hi, builder, created_at, aside)
    return result


def preview_build(spark: SparkSession, catalog: DataFrame, links: DataFrame, name: str, version: str, start, end,
                  sources: Sources) -> DataFrame:
    """Dry run: recompute the whole chain from empty and return the target's rows; nothing is read or written."""
    memory = MemoryStore(spark)
    backfill_chain(spark, memory, catalog, links, name, version, start, end, sources)
    d = load_definitions(catalog)[(name, version)]
    return memory.read(name, version, list(d.fields))


def read_through(spark: SparkSession, store: DatasetStore, d: Definition, start, end, sources: Sources,
                 build_data: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(rows, coverage)``: the stored rows of ``[start, end]`` after an optional fill, and the coverage row.

    Rows are returned as stored, with no calendar check.  The expected count
    is the calendar grid from the first open instant at or after ``start``,
    not clamped to the start date.
    """
    if build_data:
        backfill(spark, store, d, [], sources, start, end)
    rows = store.read(d.name, d.version, list(d.fields), start, end, d.daily)
    grid = cal.calendar_grid(spark, d.calendar, d.granularity, start, end, sources.closures, sources.sessions)
    return rows, summaries.coverage_counts(grid, rows, build_data)


def delete_range(spark: SparkSession, store: DatasetStore, catalog: DataFrame, name: str, version: str,
                 start, end, missing_ok: bool = False) -> DataFrame:
    """Delete a dataset version's rows in ``[start, end]``; one row: count and actual first and last instant.

    The dataset must be declared.  No calendar check is made and nothing
    derived from the rows is touched.
    """
    from tidemark.session import fresh_path
    from tidemark.sources.stored import definition

    d = Definition.from_row(definition(catalog, name, version))
    report = store.delete_range(name, version, list(d.fields), start, end, fresh_path(spark, "delete"),
                                d.daily, missing_ok)
    return spark.createDataFrame([(report["rows_deleted"], report["start"], report["end"])],
                                 "rows_deleted bigint, start timestamp_ntz, end timestamp_ntz")


def repair_range(spark: SparkSession, store: DatasetStore, catalog: DataFrame, name: str, version: str,
                 start, end, sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Delete a stale range and build it again from the sources; ``(report, rows of the range)``."""
    report = delete_range(spark, store, catalog, name, version, start, end, missing_ok=True).checkpoint()
    d = load_definitions(catalog)[(name, version)]
    backfill(spark, store, d, [], sources, start, end)
    return report, store.read(name, version, list(d.fields), start, end, d.daily)
