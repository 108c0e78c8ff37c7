"""Display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(last: str | Column = "last_name", first: str | Column = "first_name") -> Column:
    """``"last, first"`` exactly as stored; null when either part is null."""
    last = F.col(last) if isinstance(last, str) else last
    first = F.col(first) if isinstance(first, str) else first
    return F.concat(last, F.lit(", "), first)
