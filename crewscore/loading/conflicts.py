"""Stored values that the newest landed lines contradict.

The loader never changes a stored row, so a transfer to another station or a corrected acuity is
skipped.  This report shows what the source systems now say instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore import schemas
from crewscore.loading.extracts import CALL_FORMAT, STAFF_FORMAT, ExtractFormat
from crewscore.loading.loader import checked_lines
from crewscore.sources.csv_export import as_text


def newest_lines(lines: DataFrame, fmt: ExtractFormat, roster: DataFrame | None = None) -> DataFrame:
    """(key, newest): each key's last valid line by arrival, with its place and values."""
    valid = checked_lines(lines, fmt, roster).filter(F.size("errors") == 0)
    line = F.struct("arrived_at", "file_name", "line_no", F.struct(*fmt.columns).alias("row"))
    return valid.groupBy(F.col(fmt.key).alias("key")).agg(F.max(line).alias("newest"))


def contradicted(stored: DataFrame, newest: DataFrame, fmt: ExtractFormat, table_name: str) -> DataFrame:
    """One row per stored key and column where the newest line says something else.

    The stored table is only scanned, for the keys that have landed.  Repeated rows count once.
    """
    types = schemas.field_types(fmt.schema)
    landed = stored.withColumnRenamed(fmt.key, "key").join(newest.select("key"), "key", "left_semi")
    others = [name for name in fmt.columns if name != fmt.key]
    once = landed.groupBy("key").agg(F.first(F.struct(*others)).alias("own"))
    both = once.join(newest, "key")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"own.{name}").eqNullSafe(F.col(f"newest.row.{name}")), F.struct(
            F.lit(name).alias("column_name"), as_text(f"own.{name}", types[name]).alias("stored_value"),
            as_text(f"newest.row.{name}", types[name]).alias("sent_value"))) for name in others]))
    return (both.select("key", "newest", F.explode(differing).alias("value"))
            .select(F.lit(table_name).alias("table_name"), F.col("key").alias("key_value"), "value.*",
                    "newest.file_name", "newest.arrived_at", "newest.line_no"))


def stored_value_conflicts(staff: DataFrame, calls: DataFrame, staff_lines: DataFrame, call_lines: DataFrame) -> DataFrame:
    """Contradicted values of the roster and the call history; nothing stored is changed.

    Lines count when the loader would not reject them, so calls may be crewed by staff who have
    only just landed.  Two nulls are equal, a null differs from any value, text compares exactly.
    """
    newest_staff = newest_lines(staff_lines, STAFF_FORMAT)
    roster = staff.select("moh_id").unionByName(newest_staff.select(F.col("key").alias("moh_id"))).distinct()
    newest_calls = newest_lines(call_lines, CALL_FORMAT, roster)
    return (contradicted(staff, newest_staff, STAFF_FORMAT, "paramedics")
            .unionByName(contradicted(calls, newest_calls, CALL_FORMAT, "ambulance_calls")))
