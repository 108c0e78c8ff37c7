"""The monthly exposure score and its variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore.functions.dates import month_start
from crewscore.operators.standing import with_category_standing
from crewscore.plans.exposures import all_exposures

SCORE_COLUMNS = ("last_name", "first_name", "category", "call_month", "monthly_exposure_count",
                 "service_wide_avg", "rank_in_category")


def trauma_score(exposures: DataFrame, by_id: bool = False, date_col: str = "call_date") -> DataFrame:
    """Distinct exposure calls per person, category and month, with mean and rank.

    People are keyed by exact name, so namesakes merge and a call they share
    counts once; ``by_id=True`` keys by staff ID instead (names then come along
    from the exposure rows).  ``service_wide_avg`` is the mean count over every
    row of the category, all months and people, rounded to one place with halves
    away from zero; ``rank_in_category`` ranks counts within the category, ties
    sharing a rank and leaving a gap.  Months without exposures have no row.

    Plan: one two-phase distinct count (partial aggregates before each shuffle,
    so a hot crew member moves one row per task), then a broadcast of the small
    (category, count) histogram for the mean and rank.
    """
    return score_from_counts(monthly_counts(exposures, by_id, date_col), by_id)


def _keys(by_id: bool) -> list[str]:
    return (["medic_id"] if by_id else []) + ["last_name", "first_name", "category"]


def monthly_counts(exposures: DataFrame, by_id: bool = False, date_col: str = "call_date",
                   also: tuple[str, ...] = ()) -> DataFrame:
    """Distinct exposure calls per person (name or ID), category and month, and per columns ``also``."""
    return (exposures.withColumn("call_month", month_start(date_col))
            .groupBy(*also, *_keys(by_id), "call_month")
            .agg(F.count_distinct("call_id").alias("monthly_exposure_count")))


def add_counts(base: DataFrame, delta: DataFrame, by_id: bool = False) -> DataFrame:
    """Monthly counts after new calls: the sum of both per key.

    Exact when the new calls' IDs are not among the base's calls, which
    insert-if-absent loading guarantees.
    """
    keys = _keys(by_id) + ["call_month"]
    return (base.select(*keys, "monthly_exposure_count")
            .unionByName(delta.select(*keys, "monthly_exposure_count"))
            .groupBy(*keys).agg(F.sum("monthly_exposure_count").cast("long")
                                .alias("monthly_exposure_count")))


def score_from_counts(counts: DataFrame, by_id: bool = False) -> DataFrame:
    """The score rows for given monthly counts: the category mean and rank added."""
    scored = with_category_standing(counts, "monthly_exposure_count")
    return scored.select(*_keys(by_id), "call_month", "monthly_exposure_count", "service_wide_avg",
                         "rank_in_category")


def window_counts(calls: DataFrame, staff: DataFrame, as_of: str | dt.date, months: int,
                  by_id: bool = False) -> DataFrame:
    """``monthly_counts`` of the last ``months`` + 1 calendar months with their calls only.

    The window ends at the latest month with any exposure.  That month is found once, among the
    newest month's calls or else the last year's if they hold one, and the window's first day then
    bounds the scan of the calls.  Calls stored by month bring their partition column
    ``call_month``, and older files are then never read; otherwise only the row groups'
    statistics can spare them.
    """
    if not 1 <= months <= 12:
        raise ValueError("months must be between 1 and 12")
    by_month = "call_month" in calls.columns

    def since(day: dt.datetime) -> DataFrame:
        recent = calls.filter(F.col("date_of_call") >= F.lit(day).cast("timestamp_ntz"))
        return recent.filter(F.col("call_month") >= F.lit(day.date().replace(day=1))) if by_month else recent

    newest = calls.agg(F.max("call_month" if by_month else "date_of_call")).first()[0]
    latest = None
    starts = [] if newest is None else [dt.datetime(newest.year - back, newest.month, 1) for back in (0, 1)]
    for day in (*starts, dt.datetime.min):
        if latest is None:
            latest = all_exposures(since(day), staff, as_of).agg(F.max(month_start("call_date"))).first()[0]
    if latest is None:
        return monthly_counts(all_exposures(calls.limit(0), staff, as_of), by_id)
    month = latest.year * 12 + latest.month - 1 - months
    first = dt.datetime(month // 12, month % 12 + 1, 1)
    return monthly_counts(all_exposures(since(first), staff, as_of), by_id)
