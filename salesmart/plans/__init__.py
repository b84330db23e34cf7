"""The warehouse jobs and reports, built from operators and sinks.

* ``calendar``    - the calendar dimension.
* ``revenue``     - daily revenue: single-day load, scheduled job, backfill,
  replay over the run-date map, merge of late records.
* ``products``    - monthly per-product totals: single-month load, backfill,
  ranking.
* ``month_lines`` - counted order lines kept partitioned by order month.
* ``replay``      - the run-date map and its lookups.
* ``audit``       - the audit log writer, a run's audit trail, run summaries.
* ``reports``     - data-quality listings and analyst reports.
"""
