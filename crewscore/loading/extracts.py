"""Landed drops: their formats, and typed reads of their lines.

A landed table has one row per physical line: ``file_name``, ``arrived_at`` (one
delivery is a file name and arrival time), ``line_no`` (line 1 is the header)
and ``line``.  Data lines are bound to the fixed header of their format by
name, so a drop whose column order differs from the stored table's still lands
in the right columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewscore import schemas
from crewscore.functions.convert import convert
from crewscore.functions.csvtext import csv_fields, is_well_formed

LINE_KEY = ("file_name", "arrived_at", "line_no")


@dataclass(frozen=True)
class ExtractFormat:
    """How one kind of drop is read, checked and keyed."""

    kind: str
    header: tuple[str, ...]
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    seat_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


STAFF_FORMAT = ExtractFormat("staff", schemas.STAFF_HEADER, schemas.STAFF, "moh_id",
                             schemas.STAFF_REQUIRED, schemas.STAFF_MAX_LENGTH)
CALL_FORMAT = ExtractFormat("calls", schemas.CALL_HEADER, schemas.CALLS, "call_id",
                            schemas.CALL_REQUIRED, schemas.CALL_MAX_LENGTH, schemas.SEAT_COLUMNS)


def raw_name(column: str) -> str:
    return f"_raw_{column}"


def typed_lines(lines: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """Data lines with each field as text (``_raw_<col>``) and converted (``<col>``).

    Line 1 of a delivery is its header and is ignored, whatever it says: fields are bound by
    name through the format's fixed header.  Adds ``_field_count`` and ``_well_formed``.  A
    missing trailing field is null and extra fields are ignored here; the checks decide what
    that means.
    """
    types = schemas.field_types(fmt.schema)
    data = (lines.filter(F.col("line_no") > 1)
            .select(*LINE_KEY, "line", csv_fields("line").alias("_fields")))
    raw = data.select(*LINE_KEY, "line", F.size("_fields").alias("_field_count"),
                      is_well_formed("line").alias("_well_formed"),
                      *[F.get("_fields", F.lit(fmt.header.index(c))).alias(raw_name(c)) for c in fmt.columns])
    return raw.select("*", *[convert(F.col(raw_name(c)), types[c]).alias(c) for c in fmt.columns])


def cast_lines(lines: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """Exploratory typed read: one row per data line, unconvertible values null, nothing rejected."""
    header_order = [c for c in fmt.header]
    return typed_lines(lines, fmt).select(*LINE_KEY, *header_order)


def strict_lines(lines: DataFrame, fmt: ExtractFormat, integers: tuple[str, ...],
                 allowed: dict[str, tuple[str, ...]]) -> DataFrame:
    """Typed read that fails the whole job if any line is malformed.

    A line fails when its field count is wrong, one of ``integers`` is empty or
    does not convert, or a column of ``allowed`` holds another value.  All lines are
    checked in one aggregate before the first row is returned, so a reader that
    asks for a few rows gets the error too.
    """
    typed = typed_lines(lines, fmt)
    bad = (~F.col("_well_formed")) | (F.col("_field_count") != len(fmt.header))
    for column in integers:
        bad = bad | F.col(column).isNull()
    for column, values in allowed.items():
        bad = bad | ~F.coalesce(F.col(raw_name(column)).isin(*values), F.lit(False))
    place = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    first = typed.filter(bad).agg(F.min(place)).scalar()
    message = F.concat(F.lit("malformed line "), first)
    return typed.filter(F.when(first.isNull(), True).otherwise(F.raise_error(message).isNull())).select(*fmt.columns)
