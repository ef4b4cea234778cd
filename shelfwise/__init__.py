"""shelfwise: retail analytics jobs for a multi-company star schema, written as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- table catalog with declared schemas, loaders, and the versioned Parquet table store.
* ``functions`` -- reusable Column builders: fiscal calendar, business codes, money arithmetic.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks: enrichment, like-for-like
  intervals, stacked reconciliation, month-offset pivots and forward date windows.
* ``plans``     -- the reports, checks and table builds, each a function of ``(spark, root)``.
* ``streaming`` -- Structured Streaming jobs that keep the sales fact and stock positions current.
"""

__version__ = "0.1.0"
