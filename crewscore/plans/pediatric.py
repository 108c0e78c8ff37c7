"""Pediatric and all-time exploration reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewscore.operators.classify import classify
from crewscore.operators.crew import explode_seats, roster_names, with_seat_names
from crewscore.operators.standing import with_category_standing
from crewscore.plans import rules as R
from crewscore.plans.exposures import with_patient_age


def acute_pediatric_calls(calls: DataFrame, staff: DataFrame,
                          as_of: str | dt.date | Column) -> DataFrame:
    """Every acute pediatric call (child, triage 1 or 2) with the first two crew names."""
    acute = with_patient_age(calls, as_of).filter(R.acute_pediatric())
    named = with_seat_names(acute, staff, seats=(1, 2))
    return named.select("call_id", "date_of_call", "ctas", "problem_code", "patient_age",
                        "attending_paramedic_id", "paramedic_2_id", "attending_last_name",
                        "attending_first_name", "paramedic_2_last_name", "paramedic_2_first_name")


def acute_pediatric_counts(calls: DataFrame, staff: DataFrame, as_of: str | dt.date | Column,
                           filter_all_seats: bool = False,
                           codes: Sequence[float] | None = None) -> DataFrame:
    """Distinct calls per medic from seat 1 and from seat 2 of acute pediatric calls.

    As the exploration query was written, the acute filter binds to seat 2 only, so
    seat 1 counts every call; ``filter_all_seats=True`` applies it to both seats.
    ``codes`` restricts both seats to those problem codes.  The output is the
    distinct (count, name) combinations, so namesakes with equal counts collapse.
    """
    aged = with_patient_age(calls, as_of)
    if codes is not None:
        aged = aged.filter(F.col("problem_code").isin(*codes))
    acute = R.acute_pediatric()
    seat_filters = {2: acute}
    if filter_all_seats:
        seat_filters[1] = acute
    pairs = explode_seats(aged, keep=("call_id",), seats=2, seat_filters=seat_filters)
    per_medic = (pairs.join(roster_names(staff), "medic_id")
                 .groupBy("medic_id", "last_name", "first_name")
                 .agg(F.count_distinct("call_id").alias("total_acute_ped")))
    return (per_medic.select("total_acute_ped", "last_name", "first_name").distinct()
            .orderBy(F.desc("total_acute_ped")))


def pediatric_vsa_counts(calls: DataFrame, staff: DataFrame, as_of: str | dt.date | Column,
                         filter_all_seats: bool = False) -> DataFrame:
    """The acute pediatric counts over calls without vital signs (codes 1 and 2) only."""
    return acute_pediatric_counts(calls, staff, as_of, filter_all_seats, codes=R.VSA_CODES)


def category_ranking(calls: DataFrame, staff: DataFrame, as_of: str | dt.date | Column) -> DataFrame:
    """All-time distinct exposure calls per medic over seats 1-2 for three categories.

    Grouped by staff ID, so namesakes give separate rows with equal names; the
    category mean and rank follow as in the monthly score.
    """
    matched = classify(with_patient_age(calls, as_of), R.exploration_rules())
    seated = explode_seats(matched, keep=("call_id", "category"), seats=2)
    counts = (seated.join(roster_names(staff), "medic_id")
              .groupBy("medic_id", "last_name", "first_name", "category")
              .agg(F.count_distinct("call_id").alias("exposure_count")))
    ranked = with_category_standing(counts, "exposure_count")
    return ranked.select("last_name", "first_name", "category", "exposure_count",
                         "service_wide_avg", "rank_in_category")
