"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_distinct_values(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                        rank_col: str = "rank") -> DataFrame:
    """Rows whose dense rank within the group is at most k, so all ties are kept.

    Filtering directly on the rank lets Spark insert a partial group limit before
    the shuffle, so only each task's local leaders move.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w).cast("long")).filter(F.col(rank_col) <= k)


def top_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """At most k rows per group, in the given total order."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")
