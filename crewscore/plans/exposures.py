"""Exposure rows: one per crew seat, call and matching category.

The stored call history is classified once and its seats exploded once, so a
single scan feeds every seat and category, and the roster join sees only the
calls that match some rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewscore.functions.dates import completed_years
from crewscore.operators.classify import Rule, classify
from crewscore.operators.crew import explode_seats, roster_names
from crewscore.plans import rules as R

EXPOSURE_COLUMNS = ("medic_id", "last_name", "first_name", "call_id", "call_date", "category")


def with_patient_age(calls: DataFrame, as_of: str | dt.date | Column | None) -> DataFrame:
    """All call columns plus ``patient_age`` and ``call_date``.

    ``patient_age`` is the completed years from the birth date to ``as_of``.  With
    ``as_of=None`` the age is taken on the day of the call instead.  Taking it on a
    fixed day, as the stored score does, means old pediatric calls change category
    as time passes; the call's own date does not.
    """
    call_date = F.to_date("date_of_call")
    on = call_date if as_of is None else as_of
    return calls.withColumns({"patient_age": completed_years("date_of_birth", on),
                              "call_date": call_date})


def exposures(calls: DataFrame, staff: DataFrame, as_of: str | dt.date | Column | None,
              rules: Sequence[Rule], seats: int = 3, date_col: str = "call_date",
              extra: Sequence[str] = ()) -> DataFrame:
    """Crew-seat exposures under ``rules``; repeated call rows and double seats repeat.

    ``date_col`` picks the date each row carries: ``call_date`` (the call's date)
    or ``date_of_call`` (the full dispatch timestamp).  ``extra`` call columns
    (such as ``station``) are carried along at the end.
    """
    matched = classify(with_patient_age(calls, as_of), rules)
    seated = explode_seats(matched, keep=("call_id", date_col, "category", *extra), seats=seats)
    return (seated.join(roster_names(staff), "medic_id")
            .select("medic_id", "last_name", "first_name", "call_id", date_col, "category", *extra))


def all_exposures(calls: DataFrame, staff: DataFrame, as_of: str | dt.date | Column) -> DataFrame:
    """Every exposure under the four deployed rules, age taken on ``as_of``."""
    return exposures(calls, staff, as_of, R.deployed_rules())


def monthly_exposures(calls: DataFrame, staff: DataFrame, as_of: str | dt.date | Column) -> DataFrame:
    """The legacy second name of ``all_exposures``; despite it, nothing is grouped by month."""
    return all_exposures(calls, staff, as_of)


def medical_exposures(calls: DataFrame, staff: DataFrame, as_of: str | dt.date | Column) -> DataFrame:
    """The alternative definition: medical arrests only in the adult band, full timestamps kept."""
    return exposures(calls, staff, as_of, R.medical_rules(), date_col="date_of_call")


def all_exposures_corrected(calls: DataFrame, staff: DataFrame) -> DataFrame:
    """Corrected rules: age at the call, code 2 as traumatic, inclusive 18-60 band."""
    return exposures(calls, staff, None, R.corrected_rules())


def pediatric_ctas_exposures(calls: DataFrame, staff: DataFrame,
                             as_of: str | dt.date | Column) -> DataFrame:
    """Exposures to critically ill children, one category per triage level 1 and 2."""
    return exposures(calls, staff, as_of, R.pediatric_ctas_rules())


def call_categories(calls: DataFrame, as_of: str | dt.date | Column,
                    rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per distinct call and matching category, whatever the crew.

    Repeated rows of a call are copies, so the distinct set over the carried
    values is exact; partial aggregation removes copies before the shuffle, so
    even a call repeated on a third of all rows moves one row per task.
    """
    matched = classify(with_patient_age(calls, as_of), rules or R.deployed_rules())
    return matched.select("call_id", "category", "call_date", "problem_code", "ctas").distinct()


def crew_roster_assignments(calls: DataFrame, staff: DataFrame, seats: int = 3) -> DataFrame:
    """One row per occupied seat naming a roster member, with names and the call's date."""
    seated = explode_seats(calls.withColumn("call_date", F.to_date("date_of_call")),
                           keep=("call_id", "call_date"), seats=seats)
    return (seated.join(roster_names(staff), "medic_id")
            .select("call_id", F.col("seat").cast("int").alias("seat"), "medic_id", "last_name",
                    "first_name", "call_date"))


def describe_problems(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Each call with its problem-code group and description.

    A code listed more than once takes its entry with the highest ``code_seq``.
    The code list is a fixed reference list (a few dozen entries), so it is
    broadcast; the call side is never shuffled.
    """
    latest = (codes.groupBy("problem_code")
              .agg(F.max_by(F.struct("code_group", "description"), "code_seq").alias("_entry"))
              .select("problem_code", F.col("_entry.code_group").alias("code_group"),
                      F.col("_entry.description").alias("description")))
    return (calls.select("call_id", "date_of_call", "problem_code")
            .join(F.broadcast(latest), "problem_code", "left")
            .select("call_id", "date_of_call", "problem_code", "code_group", "description"))
