"""Expected-result SQL (DuckDB dialect) stating what each deterministic job returns.

Each ``<job>.sql`` file reads the raw tables as views named after them
(``order_headers``, ``order_details``, ``products``, ``etl_log_events``,
``replay_dates``) and returns the same rows and columns as the job of that
name in ``salesmart.runs``. They are written independently of the Spark
plans, so comparing the two checks the jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
