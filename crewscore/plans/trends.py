"""Service-level views of exposure: monthly trend, stations, and time since the last exposure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewscore.functions.dates import as_date, month_start


def service_monthly_totals(exposures: DataFrame) -> DataFrame:
    """Per category and month: distinct exposure calls and distinct staff exposed.

    The service's trend line: whether traumatic calls, and the number of people
    who attend them, are rising.  Both counts are exact two-phase distinct
    aggregates, so no month's calls meet in one task before being reduced.
    """
    return (exposures.withColumn("call_month", month_start("call_date"))
            .groupBy("category", "call_month")
            .agg(F.count_distinct("call_id").alias("exposure_calls"),
                 F.count_distinct("medic_id").alias("staff_exposed")))


def station_exposures(exposures: DataFrame) -> DataFrame:
    """Per call station and category: distinct exposure calls and distinct staff exposed.

    ``exposures`` must carry the call's ``station``; a null station is its own group.
    """
    return (exposures.groupBy("station", "category")
            .agg(F.count_distinct("call_id").alias("exposure_calls"),
                 F.count_distinct("medic_id").alias("staff_exposed")))


def last_exposure(exposures: DataFrame, as_of: str | dt.date | Column) -> DataFrame:
    """Per medic and category: the latest exposure, days from it to ``as_of``, and the all-time total.

    A check-in list sorted by ``days_since_last`` shows who was exposed most
    recently; the total puts it in context.
    """
    return (exposures.groupBy("medic_id", "last_name", "first_name", "category")
            .agg(F.max("call_date").alias("last_exposure_date"),
                 F.count_distinct("call_id").alias("total_exposures"))
            .withColumn("days_since_last",
                        F.datediff(as_date(as_of), F.col("last_exposure_date")).cast("long")))


def exposure_streaks(counts: DataFrame, min_months: int = 3) -> DataFrame:
    """People with exposures in a category in each of the last ``min_months`` or more months.

    ``counts`` holds monthly counts per (last_name, first_name, category,
    call_month), such as the monthly score.  The streak is the run of
    consecutive calendar months with an exposure that ends at the latest month
    with any exposure in the service.  Each window partition is one person and
    category and holds at most one row per month of history, however many
    calls the person attended.
    """
    month_index = F.year("call_month") * 12 + F.month("call_month")
    latest = counts.agg(F.max(month_index)).scalar()
    person = Window.partitionBy("last_name", "first_name", "category").orderBy(F.desc("_m"))
    ranked = (counts.select("last_name", "first_name", "category", month_index.alias("_m"))
              .withColumn("_gap", latest - F.col("_m") - (F.row_number().over(person) - 1)))
    return (ranked.filter(F.col("_gap") == 0)
            .groupBy("category", "last_name", "first_name")
            .agg(F.count(F.lit(1)).alias("streak_months"))
            .filter(F.col("streak_months") >= min_months))
