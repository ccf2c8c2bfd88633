"""Text conforming expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware, so that non-breaking and
# other wide spaces around names count as edges too.
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"


def trim_edges(text: Column) -> Column:
    """``text`` without leading and trailing white space; inner text untouched."""
    return F.regexp_replace(text, _EDGE_WHITE_SPACE, "")


def conform_segment(segment: Column) -> Column:
    """One spelling per market segment: edge-trimmed and upper-cased.

    'building', 'Building' and 'BUILDING ' all become 'BUILDING'.  Null stays
    null and a value that is empty after trimming becomes null.
    """
    upper = F.upper(trim_edges(segment))
    return F.when(upper != F.lit(""), upper)
