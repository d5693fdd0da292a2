"""Fill every declared dataset over a range, and report what became of each.

Datasets are filled after their dependencies.  Each fill is all or nothing, and one that fails stops only
what is built from it: everything filled before stays, and unrelated datasets go on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import summaries
from tidemark.plans import backfill as bf
from tidemark.plans.builders import BUILDERS, Builder, Sources
from tidemark.sources.dataset_store import DatasetStore

REPORT = "name string, version string, status string, missing_timestamps bigint, built_timestamps bigint"


def fill_catalog(spark: SparkSession, store: DatasetStore, catalog: DataFrame, links: DataFrame, sources: Sources, start, end,
                 builders: dict[str, Builder] | None = None, failures_path: str | None = None) -> DataFrame:
    """One row for each dataset: ``status``, how many instants were missing before and how many got a row.

    ``no_source``: no builder is known, so stored rows are served as they are.  ``blocked``: a dependency failed
    or is blocked itself.  ``complete``: nothing was missing.  ``failed``: some missing instant has no usable
    dependency row, or built rows break the declared fields, and nothing was written.  Else ``built``.
    ``failures_path`` gets the reason of each failure, with the dependency and first instants behind it.
    """
    defs, linked, known = bf.load_definitions(catalog), bf.links_by_dataset(links), BUILDERS | (builders or {})
    grids = summaries.catalog_grids(spark, catalog, start, end, sources.closures, sources.sessions, clamp_to_start_date=True)
    there = reduce(DataFrame.unionByName, [
        store.read(d.name, d.version, list(d.fields), start, end, d.daily)
        .select(F.lit(d.name).alias("dataset_name"), F.lit(d.version).alias("dataset_version"), "timestamp") for d in defs.values()])
    missing = {(r["dataset_name"], r["dataset_version"]): r["count"]
               for r in summaries.missing_timestamps(grids, there).groupBy("dataset_name", "dataset_version").count().collect()}
    status, rows, failures = {}, [], []
    for key in bf.build_order(linked, sorted(defs)):
        d, built = defs[key], 0
        deps = [(defs[(n, v)], offset) for n, v, offset in linked.get(key, ())]
        if d.builder not in known:
            status[key] = "no_source"
        elif any(status[(dep.name, dep.version)] in ("failed", "blocked") for dep, _ in deps):
            status[key] = "blocked"
        elif not missing.get(key):
            status[key] = "complete"
        else:
            try:
                new = bf.backfill(spark, store, d, deps, sources, start, end, known[d.builder], usable_only=True)
                built, status[key] = new.select("timestamp").distinct().count(), "built"
            except (bf.DependencyGap, bf.SchemaViolation) as e:
                status[key] = "failed"
                failures += [(*key, str(e), *gap) for gap in getattr(e, "gaps", None) or [(None, None)]]
        rows.append((*key, status[key], missing.get(key, 0), built))
    if failures_path:
        spark.createDataFrame(failures, "name string, version string, reason string, dep_name string, timestamp timestamp_ntz").write.mode("append").parquet(failures_path)
    return spark.createDataFrame(rows, REPORT)
