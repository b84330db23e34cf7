"""Typed scans of the raw source tables."""

from salesmart.sources.tables import (
    read_table,
    source_scan_details,
    source_scan_headers,
    source_scan_products,
)

__all__ = [
    "read_table",
    "source_scan_details",
    "source_scan_headers",
    "source_scan_products",
]
