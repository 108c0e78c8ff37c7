"""Where each staff member was posted over time, and the exposure calls attended there.

The roster keeps one row per person, so after a transfer all past exposures seem to belong to the
new station.  The landed roster snapshots still tell when each posting began.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewscore.loading.extracts import STAFF_FORMAT
from crewscore.loading.loader import checked_lines, load_all
from crewscore.operators.classify import matches_any
from crewscore.operators.crew import explode_seats
from crewscore.plans.exposures import with_patient_age
from crewscore.plans.rules import deployed_rules
from crewscore.sources.warehouse import Warehouse

POSTING = ("level", "station", "platoon")


def postings(staff: DataFrame, staff_lines: DataFrame) -> DataFrame:
    """(moh_id, posting_no, level, station, platoon, valid_from, valid_to) for everyone stored.

    A person begins with the stored row; each snapshot then counts with its last valid line for
    the person.  Entries that change nothing belong to the posting before them.  Only these few
    entries of a person are ever sorted together, however often a snapshot repeats a line.
    """
    place = F.struct(*POSTING).alias("place")
    valid = checked_lines(staff_lines, STAFF_FORMAT).filter(F.size("errors") == 0)
    sent = (valid.groupBy("moh_id", "arrived_at")
            .agg(F.max(F.struct("file_name", "line_no", place)).alias("last"))
            .select("moh_id", "arrived_at", "last.place"))
    stored = (staff.groupBy("moh_id").agg(F.min(F.struct(*POSTING)).alias("place"))
              .select("moh_id", F.lit(None).cast("timestamp_ntz").alias("arrived_at"), "place"))
    in_order = Window.partitionBy("moh_id").orderBy(F.asc_nulls_first("arrived_at"))
    begins = F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("place"))
    return (stored.unionByName(sent.join(stored.select("moh_id"), "moh_id", "left_semi"))
            .withColumn("before", F.lag("place").over(in_order)).filter(begins)
            .select("moh_id", F.row_number().over(in_order).alias("posting_no"), "place.*",
                    F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(in_order).alias("valid_to")))


def with_exposure_calls(posted: DataFrame, calls: DataFrame, as_of: dt.date) -> DataFrame:
    """The postings with ``exposure_calls``: distinct calls of any exposure category while they lasted."""
    exposed = with_patient_age(calls, as_of).filter(matches_any(deployed_rules()))
    seated = explode_seats(exposed, keep=("call_id", "date_of_call"))
    began = F.col("valid_from").isNull() | (F.col("date_of_call") >= F.col("valid_from"))
    lasts = F.col("valid_to").isNull() | (F.col("date_of_call") < F.col("valid_to"))
    attended = (seated.join(posted.withColumnRenamed("moh_id", "medic_id"), "medic_id").filter(began & lasts)
                .groupBy(F.col("medic_id").alias("moh_id"), "posting_no")
                .agg(F.count_distinct("call_id").alias("exposure_calls")))
    return (posted.join(attended, ["moh_id", "posting_no"], "left")
            .select(*posted.columns, F.coalesce("exposure_calls", F.lit(0)).cast("long").alias("exposure_calls")))


def staff_postings(warehouse: Warehouse, staff_lines: DataFrame, call_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Loads the landed lines and returns every stored person's postings with their exposure calls."""
    load_all(warehouse, staff_lines, call_lines)
    return with_exposure_calls(postings(warehouse.read("staff"), staff_lines), warehouse.read("calls"), as_of)
