"""Small hand-made order, customer and nation tables with awkward rows.

All names, comments and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgerline.sources import RAW_CUSTOMERS, RAW_NATIONS, RAW_ORDERS


def day(y: int, m: int, d: int) -> dt.datetime:
    return dt.datetime(y, m, d)


def raw_order_rows() -> list[tuple]:
    rows = [
        # key, cust, status, price, date, priority, clerk, shippriority, comment
        (1, 1, "O", 10.0, day(2020, 1, 1), "1-URGENT", "clerk-1", 0, "first"),
        (1, 1, "O", 10.0, day(2020, 1, 1), "1-URGENT", "clerk-1", 0, "first"),   # exact copy
        (1, 1, "O", 10.0, day(2020, 1, 1), "1-URGENT", "clerk-1", 0, "first"),   # another copy
        (1, 1, "O", 10.0, day(2020, 1, 1), "1-URGENT", "clerk-1", 0, None),      # version: null comment
        (1, 1, "O", 10.0, day(2020, 1, 1), "1-URGENT", "clerk-1", 0, "second"),  # version: other text
        (2, 2, "O", 0.125, day(2020, 2, 1), "2-HIGH", "clerk-2", 0, "half cent up"),
        (3, 2, "O", 1.005, day(2020, 2, 2), "2-HIGH", None, 0, "float just under half"),
        (4, 3, "O", None, day(2020, 3, 1), None, "clerk-1", 0, "no price"),
        (5, 3, "O", None, day(2020, 3, 2), "3-MEDIUM", "clerk-1", 1, "no price again"),
        (6, None, "O", 5.0, day(2020, 4, 1), "5-LOW", "clerk-3", 0, "nobody"),
        (7, 999, "O", 7.0, day(2020, 4, 2), "5-LOW", "clerk-3", 0, "unknown customer"),
        (8, 4, "o", 8.0, day(2020, 5, 1), "5-LOW", "clerk-3", 0, "lower-case status"),
        (9, 4, "O ", 9.0, day(2020, 5, 2), "5-LOW", "clerk-3", 0, "padded status"),
        (10, 4, None, 10.0, day(2020, 6, 1), "5-LOW", "clerk-3", 0, "null status"),
        (11, 5, "X", -0.125, day(2020, 1, 15), "4-NOT SPECIFIED", "clerk-2", 0, "bad status"),
        (12, 5, "F", 12.0, day(2020, 5, 20), "1-URGENT", "clerk-2", 0, "27 days early"),
        (13, 6, "O", 13.0, day(2020, 6, 10), "1-URGENT", "clerk-2", 0, "tie a"),
        (13, 6, "O", 13.0, day(2020, 6, 10), "1-URGENT", "clerk-2", 0, "tie b"),
        (14, 6, "O", 14.0, day(2020, 6, 10), "1-URGENT", "clerk-2", 0, "same day"),
        (15, 7, "P", 15.0, day(2020, 7, 1), "2-HIGH", "clerk-2", 0, "known, blank segment"),
        (16, 8, "O", 16.0, day(2020, 7, 2), "2-HIGH", "clerk-4", 0, "nation unknown"),
        (17, 9, "O", 17.0, day(2020, 7, 3), "2-HIGH", "clerk-4", 0, "nation null"),
        (18, 10, "O", 18.0, day(2020, 7, 4), "2-HIGH", "clerk-4", 0, "variant segment"),
        (19, 11, "O", 19.0, day(2020, 7, 5), "2-HIGH", "clerk-4", 0, "padded segment"),
        (20, 12, "O", 20.0, day(2020, 7, 6), "3-MEDIUM", "clerk-4", 0, "null segment"),
        (5, 3, "O", 5.0, day(2019, 1, 1), "3-MEDIUM", "clerk-1", 1, "same key, late"),
        (21, 14, "O", None, day(2020, 8, 1), "4-NOT SPECIFIED", "clerk-4", 0, "only null price"),
    ]
    # A hot customer: many orders, some sharing a date, spread over the year.
    for i in range(120):
        rows.append((100 + i, 1, "O" if i % 3 else "F", float(i % 7) + 0.5,
                     day(2021, 1 + (i % 12), 1 + (i % 3)), "3-MEDIUM", "clerk-9", 0, f"hot {i % 5}"))
    return rows


def raw_customer_rows() -> list[tuple]:
    return [
        # key, name, address, nation, phone, acctbal, segment, comment
        (1, "Hot Customer", "1 Main St", 1, "10-100-100-1000", 100.0, "BUILDING", "hot"),
        (2, "  Ana Núñez ", "2 Side St", 2, "10-100-100-1001", -5.0, "building", None),
        (3, "\tTab Name\t", None, 3, None, None, "Building", "tabs"),
        (4, "Zoë", "4 Elm", 1, "(555) 0100", 0.0, "AUTOMOBILE", None),
        (5, "Five", "5 Oak", 2, "10-100-100-1004", 1.0, "MACHINERY", None),
        (6, "Six", "6 Oak", 3, "10-100-100-1005", 1.0, "FURNITURE", None),
        (7, "Seven", "7 Oak", 1, "10-100-100-1006", 1.0, "   ", "blank segment"),
        (8, "Eight", "8 Oak", 99, "10-100-100-1007", 1.0, "HOUSEHOLD", "unknown nation"),
        (9, "Nine", "9 Oak", None, "10-100-100-1008", None, "HOUSEHOLD", "null nation"),
        (10, "Ten", "10 Oak", 2, "10-100-100-1009", 1.0, "household", None),
        (11, "Eleven", "11 Oak", 3, "10-100-100-1010", 1.0, "BUILDING ", None),
        (12, "Twelve", "12 Oak", 1, "10-100-100-1011", 1.0, None, "null segment"),
        (13, "Thirteen", "13 Oak", 2, "10-100-100-1012", 1.0, "MACHINERY", "no orders"),
        (14, "Fourteen", "14 Oak", 3, "10-100-100-1013", 1.0, "BUILDING", "open, no price"),
    ]


def raw_nation_rows() -> list[tuple]:
    return [(1, "ALPHA", "first"), (2, "BETA", "second"), (3, "GAMMA", None)]


def write_tables(spark, folder: str, empty: bool = False) -> str:
    """Write the three raw tables (or empty ones) as Parquet under ``folder``."""
    tables = {
        "raw_orders": (RAW_ORDERS, raw_order_rows()),
        "raw_customers": (RAW_CUSTOMERS, raw_customer_rows()),
        "raw_nations": (RAW_NATIONS, raw_nation_rows()),
    }
    for name, (schema, rows) in tables.items():
        df = spark.createDataFrame([] if empty else rows, schema)
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def write_clean_tables(spark, folder: str, empty: bool = False) -> str:
    """Small ``orders`` and ``customer`` tables in the clean tables' layout,
    with a null price, orders without a (known) customer, status variants
    and a null segment.  Made up for the tests."""
    from ledgerline.sources import CUSTOMER, ORDERS

    orders = [
        (1, 1, "O", 10.0, day(2020, 1, 1), "1-URGENT"),
        (2, 1, "O", None, day(2020, 1, 2), "1-URGENT"),
        (3, 2, "O", 0.125, day(2020, 1, 3), "2-HIGH"),
        (4, None, "O", 4.0, day(2020, 1, 4), "2-HIGH"),
        (5, 99, "O", 5.0, day(2020, 1, 5), "2-HIGH"),
        (6, 2, "o", 6.0, day(2020, 1, 6), "3-MEDIUM"),
        (7, 2, "O ", 7.0, day(2020, 1, 7), "3-MEDIUM"),
        (8, 3, None, 8.0, day(2020, 1, 8), "3-MEDIUM"),
        (9, 3, "O", None, day(2020, 1, 9), "5-LOW"),
        (10, 4, "F", 10.0, day(2020, 1, 10), "5-LOW"),
    ]
    customers = [
        (1, "One", 1, 1.0, "BUILDING"),
        (2, "Two", 2, 2.0, "building"),
        (3, "Three", 3, 3.0, None),
        (4, "Four", 4, 4.0, "MACHINERY"),
    ]
    for name, schema, rows in (("orders", ORDERS, orders), ("customer", CUSTOMER, customers)):
        spark.createDataFrame([] if empty else rows, schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder
