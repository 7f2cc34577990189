"""Structured Streaming jobs."""

from ledgerkite.streaming.incremental_orders import incremental_order_load, read_staged_orders, start_incremental_order_load

__all__ = ["incremental_order_load", "read_staged_orders", "start_incremental_order_load"]
