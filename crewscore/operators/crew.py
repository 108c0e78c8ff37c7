"""Crew seats: who sat in which seat of a call, and their names from the roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore.schemas import SEAT_COLUMNS


def roster_names(staff: DataFrame, id_col: str = "medic_id") -> DataFrame:
    """Roster projected to an ID and the two name parts."""
    return staff.select(F.col("moh_id").alias(id_col), "last_name", "first_name")


def explode_seats(calls: DataFrame, keep: Sequence[str] = ("call_id",), seats: int = 3,
                  seat_filters: dict[int, object] | None = None) -> DataFrame:
    """One row per occupied seat: the kept call columns plus ``seat`` and ``medic_id``.

    ``seats`` limits the seats to the first 1, 2 or 3.  ``seat_filters`` maps a seat
    number to a condition the call must meet for that seat to count.  A medic in two
    seats of one call gives two rows; null seats give none.  One scan serves every
    seat, where a union of per-seat selects would scan the calls once per seat.
    """
    seat_filters = seat_filters or {}
    entries = []
    for number, column in enumerate(SEAT_COLUMNS[:seats], start=1):
        entry = F.struct(F.lit(number).alias("seat"), F.col(column).alias("medic_id"))
        condition = F.col(column).isNotNull()
        if number in seat_filters:
            condition = condition & F.coalesce(seat_filters[number], F.lit(False))
        entries.append(F.when(condition, entry))
    # A plain array keeps the explode inside generated code; empty seats are dropped after.
    return (calls.select(*keep, F.explode(F.array(*entries)).alias("_seat"))
            .filter(F.col("_seat").isNotNull())
            .select(*keep, F.col("_seat.seat").alias("seat"), F.col("_seat.medic_id").alias("medic_id")))


def crew_assignments(calls: DataFrame, staff: DataFrame, keep: Sequence[str] = ("call_id",),
                     seats: int = 3) -> DataFrame:
    """Occupied seats that name a roster member, with the member's names.

    An inner equi-join on the staff ID, so unknown IDs drop out.  The roster is a
    dimension: Spark broadcasts it when its measured size is under the broadcast
    threshold and otherwise uses a shuffle join whose hot keys adaptive execution
    splits.
    """
    return explode_seats(calls, keep, seats).join(roster_names(staff), "medic_id")


def with_seat_names(calls: DataFrame, staff: DataFrame, seats: Sequence[int] = (1, 2)) -> DataFrame:
    """Adds each listed seat's last and first name by a left join on the roster.

    Seat 1 is called ``attending``, the others ``paramedic_<n>``; a null or unknown
    ID gives null names.
    """
    out = calls
    for number in seats:
        prefix = "attending" if number == 1 else f"paramedic_{number}"
        names = staff.select(F.col("moh_id").alias(f"_{prefix}_id"),
                             F.col("last_name").alias(f"{prefix}_last_name"),
                             F.col("first_name").alias(f"{prefix}_first_name"))
        out = (out.join(names, out[SEAT_COLUMNS[number - 1]] == names[f"_{prefix}_id"], "left")
               .drop(f"_{prefix}_id"))
    return out
