"""ledgerline: order-feed analytics on Apache Spark.

The library cleans a raw order and customer feed (exact-copy removal, rule
checks, name and segment conforming) and reports on it (open-order value per
segment or nation, monthly activity, customer rankings, running totals,
quantiles and data-quality profiles).  Every job is a Spark DataFrame plan
that Catalyst optimises; heavy keys are pre-aggregated or split before any
shuffle so a single hot customer cannot stall a task.

Layout:

* ``sources``   - declared schemas, table readers and writers, stream sources.
* ``functions`` - column expressions shared by the jobs (cents, conforming).
* ``operators`` - reusable DataFrame operators (dedupe, profiling, top-n,
  range-split running scans, hot-key-split joins, sketches).
* ``plans``     - the report and cleaning jobs, each as a DataFrame transform
  plus a ``(spark, tables_dir)`` function that reads the tables itself.
* ``streaming`` - the incrementally maintained open-order totals.
"""

__version__ = "0.1.0"
