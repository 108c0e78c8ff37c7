"""Judging quarantined calls again once the roster knows their crews.

A call that lands before its new hire is on the roster is quarantined, and would stay out of the
history although nothing else is wrong with it.  The quarantine is append-only: a line's newest
row holds its current reasons, and one without reasons takes the line out.  That row is committed
together with the accepted call, so a retry that breaks off has changed neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore.loading.checks import CONFLICT, UNKNOWN_MEDIC
from crewscore.loading.extracts import CALL_FORMAT, LINE_KEY
from crewscore.loading.loader import LoadResult, checked_lines, new_load_id
from crewscore.sources.warehouse import Warehouse, new_attempt


def quarantined(warehouse: Warehouse, table: str = "calls_quarantine") -> DataFrame:
    """The lines that are in quarantine now, with their current reasons."""
    newest = F.max_by(F.struct("line", "errors"), "number").alias("now")
    return (warehouse.read_numbered(table).groupBy(*LINE_KEY).agg(newest)
            .select(*LINE_KEY, "now.*").filter(F.size("errors") > 0))


def retry_quarantine(warehouse: Warehouse, load_id: str | None = None) -> LoadResult:
    """Judges again every call line whose only fault is a crew member who was on no roster.

    Lines with a seat still unknown stay, for those seats.  Of the others, the earliest per call
    ID not stored yet is accepted; a line that says what is stored leaves the quarantine, and one
    that says otherwise stays as a conflict.
    """
    load_id, attempt = load_id or new_load_id(), new_attempt()
    waiting = quarantined(warehouse).filter(F.forall("errors", lambda error: error.startswith(f"{UNKNOWN_MEDIC}:")))
    judged = checked_lines(waiting, CALL_FORMAT, warehouse.read("staff").select("moh_id"))
    before = waiting.select(*LINE_KEY, F.col("errors").alias("before"))
    order, values = F.struct("arrived_at", "file_name", "line_no"), F.struct(*CALL_FORMAT.columns)
    lines = judged.select(*LINE_KEY, "line", "call_id", "errors", order.alias("at"), values.alias("row"))
    ready = lines.filter(F.size("errors") == 0)

    # The history is only scanned, for the few calls that wait; its rows of one call are copies.
    calls = warehouse.read("calls").join(ready.select("call_id").distinct(), "call_id", "left_semi")
    stored = calls.groupBy("call_id").agg(F.first(values).alias("stored"))
    first = ready.groupBy("call_id").agg(F.min(F.struct("at", "row")).alias("first"))
    decided = ready.join(first, "call_id").join(stored, "call_id", "left")
    accepted = F.col("stored").isNull() & (F.col("at") == F.col("first.at"))
    agrees = F.col("row").eqNullSafe(F.coalesce("stored", "first.row"))
    none = F.array().cast("array<string>")
    decided = decided.select(*LINE_KEY, "line", "row", accepted.alias("accepted"),
                             F.when(agrees, none).otherwise(F.array(F.lit(CONFLICT))).alias("errors")).persist()

    still = lines.filter(F.size("errors") > 0).join(before, list(LINE_KEY)).filter("errors != before")
    changed = decided.select(*LINE_KEY, "line", "errors").unionByName(still.select(*LINE_KEY, "line", "errors"))
    warehouse.stage("calls", decided.filter("accepted").select("row.*"), load_id, attempt)
    warehouse.stage("calls_quarantine", changed, load_id, attempt)
    warehouse.commit(load_id, attempt, ["calls", "calls_quarantine"])
    decided.unpersist()
    return LoadResult(warehouse, load_id)
