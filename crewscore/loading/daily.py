"""The daily run: load what has landed, and say whose crews need attention now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore.loading.loader import load_all
from crewscore.loading.refresh import refresh_score
from crewscore.plans.exposures import all_exposures, exposures
from crewscore.plans.reports import window_totals
from crewscore.plans.rules import deployed_rules
from crewscore.plans.scores import trauma_score
from crewscore.sources.warehouse import Warehouse, new_attempt

PERSON = ["category", "last_name", "first_name"]


def new_exposure_alerts(warehouse: Warehouse, staff_lines: DataFrame, call_lines: DataFrame, as_of: dt.date,
                        threshold: int = 3, months: int = 3, run_id: str | None = None) -> DataFrame:
    """Loads the landed lines and returns who has newly reached the threshold in a category.

    Every finished run keeps its window totals, and the next one compares with them; the first
    compares with what was stored before it, which it keeps before it loads anything.  New totals
    and alerts are committed together at the end.  A run that broke off therefore gives all its
    alerts when it is repeated, and one without news gives none.  A ``run_id`` that has finished
    is not run again: its alerts are returned.  Another window length or age date starts afresh.
    """
    warehouse.create_tables()
    run_id = run_id or f"alerts-{new_attempt()}"
    if not warehouse.is_committed(run_id):
        basis = f"{months} months, ages on {as_of}"
        kept = warehouse.newest("alert_totals")
        if kept is None or kept.basis != basis:
            score = trauma_score(all_exposures(warehouse.read("calls"), warehouse.read("staff"), as_of))
            warehouse.replace("alert_totals", window_totals(score, months), basis=basis)
        load_all(warehouse, staff_lines, call_lines)
        refresh_score(warehouse, as_of)

        attempt = new_attempt()
        totals = window_totals(warehouse.read("trauma_score"), months)
        before = warehouse.read("alert_totals").withColumnRenamed("total_exposures", "previous_total")
        alerts = (totals.filter(F.col("total_exposures") >= threshold).join(before, PERSON, "left")
                  .withColumn("previous_total", F.coalesce("previous_total", F.lit(0)))
                  .filter(F.col("previous_total") < threshold))
        warehouse.stage("alert_totals", totals, run_id, attempt)
        warehouse.stage("exposure_alerts", alerts, run_id, attempt)
        warehouse.commit(run_id, attempt, ["alert_totals", "exposure_alerts"], basis)
    return warehouse.read_load("exposure_alerts", run_id)


def crew_debriefs(warehouse: Warehouse, staff_lines: DataFrame, call_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Loads the landed lines and returns each newly stored call with an exposure, and its crew.

    ``categories`` and ``crew`` are sorted; a medic in two seats is listed once.  A rerun with
    nothing new landed gives no rows.
    """
    calls = load_all(warehouse, staff_lines, call_lines).table("calls")
    seated = exposures(calls, warehouse.read("staff"), as_of, deployed_rules(), extra=("date_of_call",))
    return seated.groupBy("call_id", "date_of_call").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.array_sort(F.collect_set(F.struct("medic_id", "last_name", "first_name"))).alias("crew"))


def load_by_month(warehouse: Warehouse, staff_lines: DataFrame, call_lines: DataFrame) -> DataFrame:
    """Loads the landed lines and returns, per calendar month, the stored calls and those just added.

    A late call joins its own month; the other months' files stay as they are.
    """
    load_id = load_all(warehouse, staff_lines, call_lines).load_id
    return warehouse.calls_by_month().groupBy("call_month").agg(
        F.count("*").alias("stored_rows"), F.count_if(F.col("load_id") == load_id).alias("added_rows"))
