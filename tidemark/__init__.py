"""tidemark: versioned, calendar-aware market time series on Spark.

The library builds, checks, reads and repairs datasets of time series whose
instants come from a trading calendar (every midnight, weekdays, exchange
sessions, every instant, or a user table of sessions).  Every operator takes
and returns Spark DataFrames; nothing loops over timestamps on the driver.

Subpackages:

* ``functions`` - column expressions: instants, calendars, lookbacks, ISO text,
  JSON payload checks.
* ``sources`` - readers of the stored tables, the tick feed and vendor replies,
  and the synthetic bar source.
* ``operators`` - joins, trailing-window aggregates, nesting, ordering, data
  quality reports and the dataset registry rules.
* ``plans`` - jobs that compose operators: backfills, previews, reads,
  deletes, repairs, record import and export.
* ``streaming`` - Structured Streaming versions of the bar and close builders.
"""

__version__ = "0.1.0"
