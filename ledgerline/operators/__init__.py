"""Reusable DataFrame operators."""

from .dedupe import copies_per_row, distinct_rows, key_repeats
from .joins import HOT_KEY_LIMIT, hot_keys, join_splitting_hot_keys
from .partitions import ROWS_PER_TASK, tasks_for
from .profile import column_profile, profile_tables
from .ranking import top_n, top_n_per_group
from .scans import (bucket_by_splits, default_ranges, key_range_splits, max_over_smaller_keys,
                    previous_in_group, running_count_and_sum, split_into_ranges)
from .sketches import approx_distinct, approx_quantiles

__all__ = [
    "HOT_KEY_LIMIT", "ROWS_PER_TASK", "approx_distinct", "approx_quantiles", "bucket_by_splits",
    "column_profile",
    "copies_per_row", "default_ranges", "distinct_rows", "hot_keys",
    "join_splitting_hot_keys", "key_range_splits", "key_repeats", "max_over_smaller_keys",
    "previous_in_group", "profile_tables", "running_count_and_sum", "split_into_ranges",
    "tasks_for", "top_n",
    "top_n_per_group",
]
