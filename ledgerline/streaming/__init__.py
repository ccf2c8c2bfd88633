"""Incrementally maintained reports and cleaning over arriving order files."""

from .backlog_stream import (item_backlog_stream, read_item_backlog,
                             start_item_backlog_stream)
from .open_orders_stream import (fold_batch_into_totals, new_open_orders,
                                 open_orders_by_segment_stream, read_stream_result,
                                 segment_lookup, segment_totals_of, start_open_order_stream)
from .quarantine_stream import (check_batch, customer_keys, quarantine_raw_orders_stream,
                                read_checked_table, start_quarantine_stream)

__all__ = ["check_batch", "customer_keys", "fold_batch_into_totals", "item_backlog_stream", "new_open_orders",
           "open_orders_by_segment_stream", "quarantine_raw_orders_stream",
           "read_checked_table", "read_item_backlog", "read_stream_result", "segment_lookup", "segment_totals_of",
           "start_item_backlog_stream",
           "start_open_order_stream", "start_quarantine_stream"]
