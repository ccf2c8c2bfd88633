"""Column expressions shared by the jobs."""

from .calendar import month_start, whole_days_between
from .digests import row_digest
from .money import cent_total, cents
from .orders import OPEN_STATUS, ORDER_STATUSES, is_open
from .text import conform_segment, trim_edges

__all__ = [
    "OPEN_STATUS", "ORDER_STATUSES", "cent_total", "cents", "conform_segment",
    "is_open", "month_start", "row_digest", "trim_edges", "whole_days_between",
]
