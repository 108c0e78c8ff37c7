"""The dashboard's reports, stored after each load for every setting a reader can pick.

A dashboard that computes its views one by one can show a leaderboard from before a load beside a
median from after it.  Here one refresh writes all reports from one state of the data into a new
folder, and a single commit then makes them current.  A reader picks a refresh once and takes
every view from it, also when the next one is committed meanwhile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore.functions.names import full_name
from crewscore.loading.loader import load_all
from crewscore.loading.refresh import refresh_score
from crewscore.operators.topk import top_rows
from crewscore.plans import reports, stations
from crewscore.sources.warehouse import Warehouse, new_attempt

LONGEST_WINDOW = 12
ACUITY_LEVELS = 5

#: Each stored report and its settings: window lengths in months, acuity levels, or none.
SETTINGS = {
    "monthly_report": [None], "top_staff_by_category": [None], "staff_options": [None], "category_options": [None],
    "window_totals": range(1, LONGEST_WINDOW + 1), "rolling_top": range(1, LONGEST_WINDOW + 1),
    "service_median": range(1, LONGEST_WINDOW + 1), "station_share": range(1, ACUITY_LEVELS + 1),
}


def totals_by_window(score: DataFrame) -> DataFrame:
    """``reports.window_totals`` for every window length at once, the length as ``setting``.

    A month counts in every window that reaches back to it, so one pass serves them all.
    """
    latest = score.agg(F.max("call_month")).scalar()
    age = F.round(F.months_between(latest, "call_month")).cast("int")
    windows = F.sequence(F.greatest("age", F.lit(1)), F.lit(LONGEST_WINDOW))
    return (score.withColumn("age", age).filter(F.col("age") <= LONGEST_WINDOW).withColumn("setting", F.explode(windows))
            .groupBy("setting", "category", *reports.NAME)
            .agg(F.sum("monthly_exposure_count").cast("long").alias("total_exposures")))


def _write(warehouse: Warehouse, score: DataFrame, calls: DataFrame, folder: str) -> None:
    """Writes every report; window reports build on the stored totals."""
    none = F.lit(None).cast("int").alias("setting")
    save = lambda name, rows: rows.write.parquet(f"{folder}/{name}")
    save("monthly_report", reports.monthly_report(score).select(none, "*"))
    save("top_staff_by_category", reports.top_staff_by_category(score).select(none, "*"))
    save("staff_options", reports.staff_options(score).select(none, "*"))
    save("category_options", reports.category_options(score).select(none, "*"))
    save("window_totals", totals_by_window(score))
    totals = warehouse.spark.read.parquet(f"{folder}/window_totals")
    order = [F.desc("total_exposures"), F.asc("last_name"), F.asc("first_name")]
    save("rolling_top", top_rows(totals, ["setting", "category"], order, 10).select(
        "setting", "category", *reports.NAME, F.col("total_exposures").alias("rolling_avg"), full_name().alias("full_name")))
    save("service_median", totals.groupBy("setting", "category").agg(
        F.median("total_exposures").cast("double").alias("benchmark_value")).withColumn("type", F.lit("Service Median")))
    save("station_share", stations.station_acuity_mix(calls.filter(F.col("ctas").between(1, ACUITY_LEVELS)))
         .withColumnRenamed("ctas", "setting"))


def current_reports(warehouse: Warehouse) -> dict[str, DataFrame] | None:
    """All reports of the newest finished refresh, each with its ``setting``; None before the first."""
    refreshes = warehouse.commits().filter(F.array_contains("tables", "dashboard"))
    newest = refreshes.agg(F.max_by("attempt", "number")).first()[0]
    if newest is None:
        return None
    return {name: warehouse.spark.read.parquet(f"{warehouse.path('dashboard')}/{newest}/{name}") for name in SETTINGS}


def refresh_dashboard(warehouse: Warehouse, staff_lines: DataFrame, call_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Loads the landed lines, stores all reports, and returns each one's number of rows.

    The result has a row for every report and setting, also where the report is empty.  A refresh
    that breaks off leaves the earlier reports current; repeating it gives what it would have given.
    """
    load_all(warehouse, staff_lines, call_lines)
    refresh_score(warehouse, as_of)
    attempt = new_attempt()
    _write(warehouse, warehouse.read("trauma_score"), warehouse.read("calls"), f"{warehouse.path('dashboard')}/{attempt}")
    warehouse.commit(f"dashboard-{attempt}", attempt, ["dashboard"], str(as_of))

    wanted = warehouse.spark.createDataFrame(
        [(name, setting) for name, settings in SETTINGS.items() for setting in settings], "report string, setting int")
    counts = None
    for name, rows in current_reports(warehouse).items():
        own = rows.groupBy("setting").agg(F.count("*").alias("row_count")).withColumn("name", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    same = (wanted["report"] == counts["name"]) & wanted["setting"].eqNullSafe(counts["setting"])
    return wanted.join(counts, same, "left").select(
        "report", wanted["setting"], F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
