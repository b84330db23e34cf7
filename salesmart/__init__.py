"""salesmart: a sales-metrics warehouse on Spark.

From order headers, order lines and the product list it computes daily order
revenue and monthly per-product totals, for one period or as a backfill, and
keeps daily revenue current from a stream of arriving orders. A calendar
dimension, a run-date map for replaying history, data-quality checks,
repeatable loads and an audit log support those metrics.

Layout:

* ``sources``   - typed scans of the raw tables.
* ``functions`` - column expressions (calendar attributes, money, log text).
* ``operators`` - DataFrame-to-DataFrame building blocks (dedup, joins,
  aggregates, checks, surrogate ids).
* ``sinks``     - table writes: overwrite, append, period replace.
* ``plans``     - the warehouse jobs and reports built from those pieces.
* ``streaming`` - the incremental daily revenue stream.
* ``runs``      - ready-to-run jobs over a folder of source tables.
"""

__version__ = "0.1.0"
