"""Structured Streaming jobs that keep results current as orders and lines arrive."""

from orderlens.streaming.streams import (
    latest_status_counts,
    start_customer_features_stream,
    start_orders_by_status_stream,
    start_revenue_by_state_stream,
)

__all__ = [
    "latest_status_counts",
    "start_customer_features_stream",
    "start_orders_by_status_stream",
    "start_revenue_by_state_stream",
]
