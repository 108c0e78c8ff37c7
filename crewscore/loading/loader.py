"""Loading landed drops into the warehouse: staff first, then calls.

Every load stages its accepted rows, its new quarantine rows and its delivery
report under one load ID and attempt, and commits them together, so a load is
all-or-nothing and a rerun over the same input stores nothing new (its keys are
stored, its quarantined lines are already quarantined).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore.loading.checks import with_errors
from crewscore.loading.extracts import CALL_FORMAT, LINE_KEY, STAFF_FORMAT, ExtractFormat, typed_lines
from crewscore.loading.outcomes import ACCEPTED, QUARANTINED, decide, delivery_report
from crewscore.sources.csv_drops import csv_lines
from crewscore.sources.warehouse import Warehouse, new_attempt

QUARANTINE_TABLE = {"staff": "staff_quarantine", "calls": "calls_quarantine"}


def checked_lines(lines: DataFrame, fmt: ExtractFormat,
                  roster_ids: DataFrame | None = None) -> DataFrame:
    """Data lines parsed, converted and checked, with their ``errors``."""
    return with_errors(typed_lines(lines, fmt), fmt, roster_ids)


def split_quarantine(lines: DataFrame, fmt: ExtractFormat,
                     roster_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows of the valid lines, rejected lines with their errors), without any key rules."""
    checked = checked_lines(lines, fmt, roster_ids)
    valid = checked.filter(F.size("errors") == 0).select(*fmt.columns)
    rejected = checked.filter(F.size("errors") > 0).select(*LINE_KEY, "line", "errors")
    return valid, rejected


def line_outcomes(lines: DataFrame, fmt: ExtractFormat, stored: DataFrame,
                  roster_ids: DataFrame | None = None, prior: DataFrame | None = None) -> DataFrame:
    """Every data line's outcome against the stored table (and roster, for calls)."""
    return decide(checked_lines(lines, fmt, roster_ids), fmt, stored.select(fmt.key), prior)


def quarantine_rows(outcomes: DataFrame) -> DataFrame:
    return (outcomes.filter(F.col("status") == QUARANTINED)
            .select(*LINE_KEY, "line", "errors"))


def persisted(rows: DataFrame) -> DataFrame:
    """Keeps rows once computed; what is lost with an executor is recomputed from the files."""
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


@dataclass(frozen=True)
class LoadResult:
    """What one committed load stored."""

    warehouse: Warehouse
    load_id: str

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read_load(name, self.load_id)


def stage_load(warehouse: Warehouse, fmt: ExtractFormat, lines: DataFrame, roster_ids,
               load: str | DataFrame, attempt: str, stored: DataFrame | None = None,
               prior: DataFrame | None = None, keep: Callable[[DataFrame], DataFrame] = persisted) -> list[str]:
    """Decides every line of ``lines`` and stages accepted rows, new quarantine rows and the report.

    ``load`` is the load's ID, or has one (``load_id``) for each delivery.  ``stored`` defaults to
    the table's committed rows.  ``keep`` holds the checked and the decided lines while they are
    used.  Returns the tables staged.
    """
    stored = warehouse.read(fmt.kind) if stored is None else stored
    # The decision reads the checked lines in several branches, and the
    # accepted rows, the quarantine and the report all read the decided lines, so
    # both are kept once computed.
    checked = keep(checked_lines(lines, fmt, roster_ids))
    outcomes = keep(decide(checked, fmt, stored.select(fmt.key), prior))
    q_table = QUARANTINE_TABLE[fmt.kind]
    already = warehouse.read(q_table).select(*LINE_KEY)
    new_quarantine = quarantine_rows(outcomes).join(already, list(LINE_KEY), "left_anti")
    accepted = outcomes.filter(F.col("status") == ACCEPTED)
    report = delivery_report(lines, outcomes, fmt.kind)
    load_id = load if isinstance(load, str) else None
    with_load = lambda rows: rows if load_id else rows.join(F.broadcast(load), ["file_name", "arrived_at"])
    writes = {fmt.kind: accepted, q_table: new_quarantine, "load_report": report}
    if fmt is CALL_FORMAT:
        writes["call_origins"] = accepted
    # The writes are small and wait for each other's scheduling more than for the cluster.
    with ThreadPoolExecutor(len(writes)) as pool:
        for write in [pool.submit(warehouse.stage, name, with_load(rows), load_id, attempt)
                      for name, rows in writes.items()]:
            write.result()
    outcomes.unpersist()
    checked.unpersist()
    return list(writes)


def new_load_id() -> str:
    return f"load-{uuid.uuid4().hex}"


def load_staff(warehouse: Warehouse, staff_lines: DataFrame, load_id: str | None = None) -> LoadResult:
    """Loads roster drops: new staff IDs are appended, bad and conflicting lines quarantined."""
    warehouse.create_tables()
    load_id, attempt = load_id or new_load_id(), new_attempt()
    tables = stage_load(warehouse, STAFF_FORMAT, staff_lines, None, load_id, attempt)
    warehouse.commit(load_id, attempt, tables)
    return LoadResult(warehouse, load_id)


def load_calls(warehouse: Warehouse, call_lines: DataFrame, load_id: str | None = None) -> LoadResult:
    """Loads call drops against the stored roster: new call IDs appended, the rest set aside."""
    warehouse.create_tables()
    load_id, attempt = load_id or new_load_id(), new_attempt()
    roster = warehouse.read("staff").select("moh_id")
    tables = stage_load(warehouse, CALL_FORMAT, call_lines, roster, load_id, attempt)
    warehouse.commit(load_id, attempt, tables)
    return LoadResult(warehouse, load_id)


def load_all(warehouse: Warehouse, staff_lines: DataFrame, call_lines: DataFrame,
             load_id: str | None = None) -> LoadResult:
    """Loads roster drops, then call drops, so calls crewed by this load's new hires resolve.

    Both halves are committed together: either the whole load is visible or none.
    """
    warehouse.create_tables()
    load_id, attempt = load_id or new_load_id(), new_attempt()
    tables = stage_load(warehouse, STAFF_FORMAT, staff_lines, None, load_id, attempt)
    roster = (warehouse.read("staff").select("moh_id")
              .unionByName(warehouse.read_staged("staff", attempt).select("moh_id")))
    tables += stage_load(warehouse, CALL_FORMAT, call_lines, roster, load_id, attempt)
    warehouse.commit(load_id, attempt, tables)
    return LoadResult(warehouse, load_id)


def load_csv_folder(warehouse: Warehouse, folder: str, staff_pattern: str = "staff_list*.csv",
                    call_pattern: str = "call_list*.csv") -> DataFrame:
    """Loads a folder of roster and call files, rosters first.

    Returns the accepted calls, each with the file, arrival and number of the line it came from.
    """
    staff_lines = csv_lines(warehouse.spark, folder, staff_pattern)
    call_lines = csv_lines(warehouse.spark, folder, call_pattern)
    result = load_all(warehouse, staff_lines, call_lines)
    return (result.table("calls").join(result.table("call_origins"), "call_id")
            .select(*CALL_FORMAT.columns, "file_name", "arrived_at", "line_no"))
