"""Incremental jobs on Structured Streaming."""

from salesmart.streaming.product_stream import product_revenue_stream
from salesmart.streaming.revenue_stream import order_revenue_stream

__all__ = ["order_revenue_stream", "product_revenue_stream"]
