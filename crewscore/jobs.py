"""Report jobs: each function reads a tables folder and returns the report's DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the service's
tables as ``<name>.parquet`` (see ``crewscore.sources.tables``), and applies the
service's standard parameters: ages on 2025-01-01, a three-month trailing
window, the top ten (or top five distinct all-time totals), and
'Varga, Teodora' as the person picked on the dashboard.  The transforms in
``crewscore.plans`` take every parameter explicitly.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from crewscore import schemas
from crewscore.loading import conflicts, extracts
from crewscore.plans import (comparisons, exposures, integrity, pediatric, reports, rules, scores,
                             stations, synthetic, trends)
from crewscore.session import fresh_folder
from crewscore.sources import csv_export, sharing, tables

AS_OF = dt.date(2025, 1, 1)
MONTHS = 3
TOP_K = 10
ALL_TIME_K = 5
PICKED_NAME = "Varga, Teodora"
ALERT_THRESHOLD = 3


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.calls(spark, tables_dir), tables.staff(spark, tables_dir)


def _score(spark: SparkSession, tables_dir: str, by_id: bool = False) -> DataFrame:
    calls, staff = _inputs(spark, tables_dir)
    return scores.trauma_score(exposures.all_exposures(calls, staff, AS_OF), by_id=by_id)


def _counts(spark: SparkSession, tables_dir: str, by_id: bool = False) -> DataFrame:
    """The score's monthly counts without mean and rank, for reports that read only counts."""
    calls, staff = _inputs(spark, tables_dir)
    return scores.monthly_counts(exposures.all_exposures(calls, staff, AS_OF), by_id=by_id)


def _window(spark: SparkSession, tables_dir: str, by_id: bool = False) -> DataFrame:
    """The monthly counts of the trailing window."""
    return scores.window_counts(*_inputs(spark, tables_dir), AS_OF, MONTHS, by_id)


def all_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = exposures.all_exposures(*_inputs(spark, tables_dir), AS_OF)
    df.createOrReplaceTempView("all_exposures")
    return df


def monthly_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = exposures.monthly_exposures(*_inputs(spark, tables_dir), AS_OF)
    df.createOrReplaceTempView("monthly_exposures")
    return df


def medical_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposures.medical_exposures(*_inputs(spark, tables_dir), AS_OF)


def all_exposures_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposures.all_exposures_corrected(*_inputs(spark, tables_dir))


def pediatric_ctas_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposures.pediatric_ctas_exposures(*_inputs(spark, tables_dir), AS_OF)


def crew_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposures.crew_roster_assignments(*_inputs(spark, tables_dir))


def patient_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposures.with_patient_age(tables.calls(spark, tables_dir), AS_OF)


def call_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposures.call_categories(tables.calls(spark, tables_dir), AS_OF)


def describe_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposures.describe_problems(tables.calls(spark, tables_dir),
                                       tables.problem_codes(spark, tables_dir))


def trauma_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _score(spark, tables_dir)
    df.createOrReplaceTempView("trauma_score")
    return df


def trauma_score_by_medic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _score(spark, tables_dir, by_id=True)


def medical_trauma_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls, staff = _inputs(spark, tables_dir)
    return scores.trauma_score(exposures.medical_exposures(calls, staff, AS_OF),
                               date_col="date_of_call")


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_report(_score(spark, tables_dir))


def top_staff_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_staff_by_category(_counts(spark, tables_dir), ALL_TIME_K)


def staff_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.staff_options(_counts(spark, tables_dir))


def category_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_options(_counts(spark, tables_dir))


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.window_totals(_window(spark, tables_dir), None)


def window_totals_by_medic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.window_totals(_window(spark, tables_dir, by_id=True), None, by_id=True)


def rolling_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_top(_window(spark, tables_dir), None, TOP_K)


def rolling_for_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_for_staff(_window(spark, tables_dir), PICKED_NAME, None)


def service_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_median(_window(spark, tables_dir), None)


def service_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_median_approx(_window(spark, tables_dir), None)


def staff_vs_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.staff_vs_median(_window(spark, tables_dir), PICKED_NAME, None,
                                   category_options(spark, tables_dir))


def service_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_total(_window(spark, tables_dir), None)


def service_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_average(_window(spark, tables_dir), None)


def service_average_by_medic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_average(_window(spark, tables_dir, by_id=True), None, by_id=True)


def rolling_with_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_with_service(_window(spark, tables_dir), None, TOP_K)


def exposure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.exposure_alerts(_window(spark, tables_dir), ALERT_THRESHOLD, None)


def staff_exposure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.staff_exposure_history(_score(spark, tables_dir), PICKED_NAME)


def station_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_share(tables.calls(spark, tables_dir), ctas=1)


def station_acuity_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_acuity_mix(tables.calls(spark, tables_dir))


def acute_pediatric_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pediatric.acute_pediatric_calls(*_inputs(spark, tables_dir), AS_OF)


def acute_pediatric_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pediatric.acute_pediatric_counts(*_inputs(spark, tables_dir), AS_OF)


def acute_pediatric_counts_all_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pediatric.acute_pediatric_counts(*_inputs(spark, tables_dir), AS_OF,
                                            filter_all_seats=True)


def pediatric_vsa_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pediatric.pediatric_vsa_counts(*_inputs(spark, tables_dir), AS_OF)


def category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pediatric.category_ranking(*_inputs(spark, tables_dir), AS_OF)


def category_vs_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.category_vs_service(exposures.all_exposures(*_inputs(spark, tables_dir), AS_OF))


def overall_vs_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.overall_vs_service(exposures.all_exposures(*_inputs(spark, tables_dir), AS_OF))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls, staff = _inputs(spark, tables_dir)
    return integrity.check_unique_keys(staff, calls)


def check_crew_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.check_crew_exists(*_inputs(spark, tables_dir))


def blocked_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls, staff = _inputs(spark, tables_dir)
    return integrity.blocked_deletes(staff, calls)


def namesake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.namesake_report(tables.staff(spark, tables_dir))


def cast_call_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracts.cast_lines(tables.call_lines(spark, tables_dir), extracts.CALL_FORMAT)


def read_staff_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed roster read that fails the whole job on any malformed roster line."""
    return extracts.strict_lines(tables.staff_lines(spark, tables_dir), extracts.STAFF_FORMAT,
                                 integers=("moh_id", "station", "platoon"),
                                 allowed={"level": schemas.LEVELS})


def export_call_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the stored calls into a new folder under the shared state folder."""
    return csv_export.export_calls(tables.calls(spark, tables_dir), fresh_folder(spark, "call-extract"))


def export_staff_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the stored roster into a new folder under the shared state folder."""
    return csv_export.export_staff(tables.staff(spark, tables_dir), fresh_folder(spark, "staff-extract"))


def synthetic_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100,000 invented calls for 2022-2024, crewed from the stored roster (seed 7)."""
    return synthetic.synthetic_calls(spark, tables.staff(spark, tables_dir),
                                     tables.problem_codes(spark, tables_dir), n=100_000, seed=7,
                                     start=dt.date(2022, 1, 1), end=dt.date(2024, 12, 31))


def service_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.service_monthly_totals(exposures.all_exposures(*_inputs(spark, tables_dir), AS_OF))


def station_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls, staff = _inputs(spark, tables_dir)
    seated = exposures.exposures(calls, staff, AS_OF, rules.deployed_rules(), extra=("station",))
    return trends.station_exposures(seated)


def last_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.last_exposure(exposures.all_exposures(*_inputs(spark, tables_dir), AS_OF), AS_OF)


def synthetic_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An invented roster the size of the stored one (seed 7)."""
    size = tables.staff(spark, tables_dir).count()
    return synthetic.synthetic_staff(spark, size, seed=7)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls, staff = _inputs(spark, tables_dir)
    return integrity.check_constraints(staff, calls)


def exposure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People exposed in a category in each of the last three or more months."""
    return trends.exposure_streaks(_counts(spark, tables_dir), min_months=3)


def stored_value_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored roster and call values that the newest landed line contradicts."""
    calls, staff = _inputs(spark, tables_dir)
    return conflicts.stored_value_conflicts(staff, calls, tables.staff_lines(spark, tables_dir),
                                            tables.call_lines(spark, tables_dir))


def share_call_history(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Writes coded copies of the call history and roster into a new shared folder; returns the calls.

    Without a ``secret`` every copy gets its own random one, and no two can be combined.
    """
    calls, staff = _inputs(spark, tables_dir)
    folder = fresh_folder(spark, "shared-history")
    return sharing.share_history(calls, staff, secret or secrets.token_hex(32), AS_OF, folder)[0]
