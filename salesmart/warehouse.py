"""Where the warehouse's tables live.

All tables are Parquet folders under one root: staging (``stg_extract``,
``stg_transform``), marts (``sales``), the calendar (``dim``) and the audit
log and run-date map (``etl``).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    """Table paths of one warehouse, all under ``root``."""

    root: str

    def table(self, namespace: str, name: str) -> str:
        """The path of table ``name`` in ``namespace``."""
        return f"{self.root.rstrip('/')}/{namespace}/{name}"

    @property
    def daily_extract(self) -> str:
        return self.table("stg_extract", "order_revenue_daily")

    @property
    def daily_transform(self) -> str:
        return self.table("stg_transform", "order_revenue_daily")

    @property
    def daily_fact(self) -> str:
        return self.table("sales", "order_revenue_daily")

    @property
    def monthly_extract(self) -> str:
        return self.table("stg_extract", "top_products_monthly")

    @property
    def monthly_transform(self) -> str:
        return self.table("stg_transform", "top_products_monthly")

    @property
    def monthly_fact(self) -> str:
        return self.table("sales", "top_products_monthly")

    @property
    def etl_log(self) -> str:
        return self.table("etl", "etl_logs")

    @property
    def run_dates(self) -> str:
        return self.table("etl", "run_date")

    @property
    def calendar(self) -> str:
        return self.table("dim", "date")
