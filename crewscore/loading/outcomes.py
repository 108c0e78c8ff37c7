"""Insert-if-absent decisions for validated lines: accepted, skipped or quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore.loading.checks import CONFLICT
from crewscore.loading.extracts import LINE_KEY, ExtractFormat

ACCEPTED = "accepted"
SKIPPED = "skipped"
QUARANTINED = "quarantined"

OUTCOME_COLUMNS = (*LINE_KEY, "line", "status", "errors")


def decide(checked: DataFrame, fmt: ExtractFormat, stored_keys: DataFrame,
          prior: DataFrame | None = None) -> DataFrame:
    """One outcome per line, with the line's typed values.

    * A line with errors is quarantined with them.
    * A valid line whose key is already stored is skipped.
    * Among the other valid lines of a key, the earliest by (arrived_at,
      file_name, line_no) is accepted; later lines with identical values are
      skipped and lines with other values are quarantined as 'conflict'.

    ``prior`` holds rows accepted earlier by the same ingest (one per key, with
    the table's columns).  They count as the earliest line of their key, so a
    delivery processed later is decided exactly as if all deliveries had been
    loaded at once.

    The earliest line per key comes from a min-aggregate over (order, values),
    which Spark pre-aggregates in every task before the shuffle, so a key
    repeated on a third of all lines still moves one row per task.  The lines
    then meet their key's winner in an equi-join whose hot keys adaptive
    execution splits.
    """
    key = fmt.key
    values = F.struct(*[F.col(c) for c in fmt.columns])
    order = F.struct(F.lit(1).alias("tier"), F.col("arrived_at"), F.col("file_name"), F.col("line_no"))
    keep = [*LINE_KEY, "line", *fmt.columns]
    is_valid = F.size("errors") == 0

    # The stored table is only scanned: its key column is probed against the
    # batch's distinct keys (broadcast when adaptive execution measures them
    # small), so the history is never shuffled for a load.
    batch_keys = checked.filter(is_valid).select(key).distinct()
    hits = (stored_keys.select(key).join(batch_keys, key, "left_semi").distinct()
            .withColumn("_stored", F.lit(True)))
    flagged = checked.select(*keep, "errors").join(hits, key, "left")
    fresh = is_valid & F.col("_stored").isNull()
    candidates = flagged.filter(fresh).select(key, order.alias("o"), values.alias("v"))
    if prior is not None:
        earlier = F.struct(F.lit(0).alias("tier"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
                           F.lit(None).cast("string").alias("file_name"),
                           F.lit(None).cast("int").alias("line_no"))
        relevant = prior.join(batch_keys, key, "left_semi")
        candidates = candidates.unionByName(relevant.select(key, earlier.alias("o"), values.alias("v")))
    winners = (candidates.groupBy(key)
               .agg(F.min(F.struct(F.col("o"), F.col("v"))).alias("_w")))
    decided = flagged.join(winners, key, "left")
    status = (F.when(~is_valid, F.lit(QUARANTINED))
              .when(F.col("_stored"), F.lit(SKIPPED))
              .when(order == F.col("_w.o"), F.lit(ACCEPTED))
              .when(values.eqNullSafe(F.col("_w.v")), F.lit(SKIPPED))
              .otherwise(F.lit(QUARANTINED)))
    errors = (F.when(~is_valid, F.col("errors"))
              .when(F.col("_stored").isNull() & ~(order == F.col("_w.o"))
                    & ~values.eqNullSafe(F.col("_w.v")), F.array(F.lit(CONFLICT))))
    return decided.select(*keep, status.alias("status"), errors.alias("errors"))


def delivery_report(lines: DataFrame, outcomes: DataFrame, kind: str) -> DataFrame:
    """Per delivery: data lines and how many were accepted, skipped and quarantined."""
    deliveries = lines.select("file_name", "arrived_at").distinct()
    counts = (outcomes.groupBy("file_name", "arrived_at")
              .agg(F.count(F.lit(1)).alias("data_lines"),
                   F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
                   F.count_if(F.col("status") == SKIPPED).alias("skipped"),
                   F.count_if(F.col("status") == QUARANTINED).alias("quarantined")))
    zero = F.lit(0).cast("long")
    return (deliveries.join(counts, ["file_name", "arrived_at"], "left")
            .select(F.lit(kind).alias("kind"), "file_name", "arrived_at",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("data_lines", "accepted", "skipped", "quarantined")]))
