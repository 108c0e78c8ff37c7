"""Checks of the stored tables' keys: duplicates, unknown crew, blocked deletes, namesakes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore import schemas
from crewscore.operators.crew import explode_seats


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows, with the row count and whether the rows are equal.

    Only the key column is shuffled over the whole table; whole rows move only for
    the duplicated keys, where equal rows are recognised by comparing the smallest
    and largest row of the key (nulls equal to nulls).
    """
    others = [c for c in df.columns if c != key]
    repeated = (df.select(key).filter(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key))
    rows = F.struct(*others)
    return (df.join(repeated, key, "left_semi").groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min(rows).eqNullSafe(F.max(rows)).alias("identical"))
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("long").alias("key_value"), "row_count", "identical"))


def check_unique_keys(staff: DataFrame, calls: DataFrame) -> DataFrame:
    """Primary-key violations: staff IDs and call IDs on more than one row."""
    return (duplicate_keys(staff, "moh_id", "paramedics")
            .unionByName(duplicate_keys(calls, "call_id", "ambulance_calls")))


def check_crew_exists(calls: DataFrame, staff: DataFrame) -> DataFrame:
    """Distinct (call, seat) whose non-null ID names nobody on the roster."""
    seats = explode_seats(calls, keep=("call_id",))
    known = staff.select(F.col("moh_id").alias("medic_id"))
    return (seats.join(known, "medic_id", "left_anti")
            .select("call_id", F.col("seat").cast("int").alias("seat"), "medic_id").distinct())


def blocked_deletes(staff: DataFrame, calls: DataFrame) -> DataFrame:
    """Roster members named in some seat of a stored call, with their distinct call count."""
    seats = explode_seats(calls, keep=("call_id",))
    members = staff.select(F.col("moh_id").alias("medic_id"))
    return (seats.join(members, "medic_id", "left_semi").groupBy("medic_id")
            .agg(F.count_distinct("call_id").alias("call_count"))
            .select(F.col("medic_id").alias("moh_id"), "call_count"))


def namesake_report(staff: DataFrame) -> DataFrame:
    """Exact full names held by two or more staff IDs, with the IDs in ascending order."""
    name = ["last_name", "first_name"]
    shared = (staff.groupBy(*name).agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") >= 2).select(*name))
    return (staff.join(shared, name, "left_semi").groupBy(*name)
            .agg(F.sort_array(F.collect_list("moh_id")).alias("moh_ids"))
            .withColumn("staff_count", F.size("moh_ids").cast("long")))


def constraint_violations(df: DataFrame, table_name: str, key: str, required: tuple[str, ...],
                          max_length: dict[str, int]) -> DataFrame:
    """Stored rows that break a required-column or text-length rule, with every reason.

    ``errors`` holds 'missing:C' for a null required column and 'too_long:C' for
    text over its limit (trailing spaces not counted), sorted.  A narrow
    projection and filter per row: nothing is shuffled.
    """
    reasons = ([F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in required]
               + [F.when(F.length(F.rtrim(F.col(c))) > n, F.lit(f"too_long:{c}"))
                  for c, n in max_length.items()])
    errors = F.array_sort(F.array_compact(F.array(*reasons)))
    return (df.select(F.lit(table_name).alias("table_name"), F.col(key).cast("long").alias("key_value"),
                      errors.alias("errors"))
            .filter(F.size("errors") > 0))


def check_constraints(staff: DataFrame, calls: DataFrame) -> DataFrame:
    """Roster and call rows that break their tables' required-column and length rules."""
    return (constraint_violations(staff, "paramedics", "moh_id", schemas.STAFF_REQUIRED,
                                  schemas.STAFF_MAX_LENGTH)
            .unionByName(constraint_violations(calls, "ambulance_calls", "call_id",
                                               schemas.CALL_REQUIRED, schemas.CALL_MAX_LENGTH)))
