"""Table readers, writers and stream sources."""

from .schemas import (CUSTOMER, ORDERS, RAW_CUSTOMERS, RAW_NATIONS, RAW_ORDER_LINES, RAW_ORDERS,
                      RAW_REDELIVERIES, TABLE_SCHEMAS)
from .sinks import write_and_reload, write_table
from .streams import drop_copies, read_parquet_stream, stream_source_pattern, with_plain_zero
from .tables import (read_if_exists, read_raw_customers, read_raw_nations, read_raw_orders,
                     read_table, table_path)

__all__ = [
    "CUSTOMER", "ORDERS", "RAW_CUSTOMERS", "RAW_NATIONS", "RAW_ORDER_LINES",
    "RAW_ORDERS", "RAW_REDELIVERIES", "TABLE_SCHEMAS", "drop_copies", "read_if_exists", "read_parquet_stream", "read_raw_customers",
    "read_raw_nations", "read_raw_orders", "read_table", "stream_source_pattern",
    "table_path", "with_plain_zero", "write_and_reload", "write_table",
]
