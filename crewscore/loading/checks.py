"""Per-line validation: every reason a landed line cannot be stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewscore import schemas
from crewscore.loading.extracts import ExtractFormat, raw_name

MALFORMED = "malformed"
CONFLICT = "conflict"
UNKNOWN_MEDIC = "unknown_medic"


def _reasons(fmt: ExtractFormat, known: dict[str, Column]) -> list[Column]:
    types = schemas.field_types(fmt.schema)
    reasons = []
    for c in fmt.columns:
        raw, typed = F.col(raw_name(c)), F.col(c)
        if c in fmt.required:
            reasons.append(F.when(raw.isNull(), F.lit(f"missing:{c}")))
        if not isinstance(types[c], T.StringType):
            reasons.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(f"bad_value:{c}")))
        if c in fmt.max_length:
            reasons.append(F.when(F.length(F.rtrim(raw)) > fmt.max_length[c], F.lit(f"too_long:{c}")))
        if c in known:
            reasons.append(F.when(typed.isNotNull() & ~known[c], F.lit(f"{UNKNOWN_MEDIC}:{c}")))
    return reasons


def with_errors(typed: DataFrame, fmt: ExtractFormat, roster_ids: DataFrame | None = None) -> DataFrame:
    """Adds ``errors``: the sorted reasons a line fails, empty for a valid line.

    'malformed' alone when the field count is wrong; otherwise 'missing:C',
    'bad_value:C', 'too_long:C' and, when a roster is given, 'unknown_medic:C' for
    a seat ID that names nobody on it.  The lines' distinct seat IDs meet the roster
    first; the lines themselves only meet the few IDs that it lacks.
    """
    known: dict[str, Column] = {}
    out = typed
    if roster_ids is not None and fmt.seat_columns:
        seats = typed.select(F.explode(F.array(*fmt.seat_columns)).alias("_id")).filter("_id IS NOT NULL")
        unknown = seats.distinct().join(roster_ids.select(F.col("moh_id").alias("_id")), "_id", "left_anti")
        for i, c in enumerate(fmt.seat_columns):
            flag = f"_unknown_{i}"
            lookup = unknown.select(F.col("_id").alias(f"_id_{i}"), F.lit(True).alias(flag))
            out = out.join(lookup, out[c] == lookup[f"_id_{i}"], "left").drop(f"_id_{i}")
            known[c] = F.col(flag).isNull()
    malformed = ~F.col("_well_formed") | (F.col("_field_count") != len(fmt.header))
    reasons = F.array_sort(F.array_compact(F.array(*_reasons(fmt, known))))
    out = out.withColumn("errors", F.when(malformed, F.array(F.lit(MALFORMED))).otherwise(reasons))
    return out.drop(*[f"_unknown_{i}" for i in range(len(fmt.seat_columns))])
