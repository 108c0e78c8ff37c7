"""How calls of each acuity level spread across stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewscore.functions.numbers import percent_half_even


def station_acuity_mix(calls: DataFrame) -> DataFrame:
    """Per triage level and station: the call count and its share of the level's calls.

    Repeated rows count again and a null station is its own group.  The level total
    is a window over the per-station counts, which hold one row per (level,
    station), so no call-level data is moved for it.
    """
    counts = calls.groupBy("ctas", "station").agg(F.count(F.lit(1)).alias("call_count"))
    level_total = F.sum("call_count").over(Window.partitionBy("ctas"))
    return counts.select("ctas", "station", "call_count",
                         percent_half_even("call_count", level_total).alias("percentage"))


def station_share(calls: DataFrame, ctas: int = 1) -> DataFrame:
    """One triage level's calls per station, as counts and percentages, by station."""
    if ctas not in (1, 2, 3, 4, 5):
        raise ValueError("ctas must be 1 to 5")
    mix = station_acuity_mix(calls.filter(F.col("ctas") == ctas))
    return mix.select("station", "call_count", "percentage").orderBy(F.asc_nulls_first("station"))
