"""Loading each delivered file as a whole or not at all.

The default loader sets bad lines aside and stores the rest of their file.  Where half a file is
worse than none, as with a database table whose constraints reject a whole statement, one line
that breaks a rule keeps its file out, and the files after it still load.

Whether a file is good depends on that file alone, so all files are judged at once, by counts of
their lines, and the good ones' keys are then dealt out in order of arrival.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewscore.loading.checks import CONFLICT
from crewscore.loading.extracts import CALL_FORMAT, STAFF_FORMAT, ExtractFormat
from crewscore.loading.loader import checked_lines, new_load_id
from crewscore.session import fresh_folder
from crewscore.sources.warehouse import Warehouse, new_attempt

DELIVERY = ["file_name", "arrived_at"]


def _distinct_keys(checked: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """Per delivery and key: the first valid line's values, and how many valid lines differ from it.

    Equal lines are counted before any shuffle, so a line repeated a million times costs nothing.
    """
    values = F.struct(*fmt.columns).alias("row")
    variants = (checked.filter(F.size("errors") == 0).groupBy(*DELIVERY, F.col(fmt.key).alias("key"), values)
                .agg(F.min("line_no").alias("line_no"), F.count("*").alias("lines")))
    return (variants.groupBy(*DELIVERY, "key")
            .agg(F.min(F.struct("line_no", "lines", "row")).alias("first"), F.sum("lines").alias("lines"))
            .select(*DELIVERY, "key", "first.row", (F.col("lines") - F.col("first.lines")).alias("differing")))


def judge_files(lines: DataFrame, checked: DataFrame, keys: DataFrame) -> DataFrame:
    """Per delivery: ``bad_lines`` and their ``errors``, as sorted distinct reasons."""
    invalid = (checked.filter(F.size("errors") > 0).groupBy(*DELIVERY)
               .agg(F.count("*").alias("invalid"), F.flatten(F.collect_set("errors")).alias("reasons")))
    conflicts = keys.filter("differing > 0").groupBy(*DELIVERY).agg(F.sum("differing").alias("differing"))
    none = F.array().cast("array<string>")
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    return (lines.select(*DELIVERY).distinct().join(invalid, DELIVERY, "left").join(conflicts, DELIVERY, "left")
            .select(*DELIVERY, (count("invalid") + count("differing")).alias("bad_lines"),
                    F.array_sort(F.array_union(F.coalesce("reasons", none), F.when(F.col("differing") > 0, F.array(F.lit(CONFLICT)))
                                               .otherwise(none))).alias("errors")))


def _stage_good_files(warehouse: Warehouse, fmt: ExtractFormat, lines: DataFrame, roster: DataFrame | None,
                      load_id: str, attempt: str) -> DataFrame:
    """Stages the new rows of all good files; returns one report row per delivery."""
    checked = checked_lines(lines, fmt, roster).persist(StorageLevel.MEMORY_AND_DISK)
    keys = _distinct_keys(checked, fmt).persist(StorageLevel.MEMORY_AND_DISK)
    files = judge_files(lines, checked, keys)
    stored = (warehouse.read(fmt.kind).select(F.col(fmt.key).alias("key"))
              .join(keys.select("key").distinct(), "key", "left_semi"))
    new = (keys.join(files.filter("bad_lines = 0"), DELIVERY, "left_semi").join(stored, "key", "left_anti")
           .groupBy("key").agg(F.min(F.struct("arrived_at", "file_name", "row")).alias("first"))
           .select("first.*").persist(StorageLevel.MEMORY_AND_DISK))
    warehouse.stage(fmt.kind, new.select("row.*"), load_id, attempt)
    appended = new.groupBy(*DELIVERY).agg(F.count("*").alias("appended"))
    report = files.join(appended, DELIVERY, "left").select(
        F.lit(fmt.kind).alias("kind"), *DELIVERY, (F.col("bad_lines") == 0).alias("loaded"),
        F.coalesce("appended", F.lit(0)).cast("long").alias("appended"), F.col("bad_lines").cast("long").alias("bad_lines"), "errors")
    path = fresh_folder(warehouse.spark, "file-report")
    report.write.parquet(path)
    for frame in (new, keys, checked):
        frame.unpersist()
    return warehouse.spark.read.parquet(path)


def load_files_or_fail(warehouse: Warehouse, staff_lines: DataFrame, call_lines: DataFrame,
                       load_id: str | None = None) -> DataFrame:
    """Loads roster files, then call files, each only if none of its lines breaks a rule.

    A line is bad when it is invalid, or when it contradicts the first valid line of the same key
    in its file, even if that key is stored already.  Good files append the keys that are not
    stored yet, the earliest file first; a failed file changes no stored table, its quarantine
    included.  Calls may be crewed by staff that this load appended.

    Returns, per delivery: kind, file_name, arrived_at, loaded, appended, bad_lines and errors.
    """
    warehouse.create_tables()
    load_id, attempt = load_id or new_load_id(), new_attempt()
    staff = _stage_good_files(warehouse, STAFF_FORMAT, staff_lines, None, load_id, attempt)
    roster = (warehouse.read("staff").select("moh_id")
              .unionByName(warehouse.read_staged("staff", attempt).select("moh_id")))
    calls = _stage_good_files(warehouse, CALL_FORMAT, call_lines, roster, load_id, attempt)
    warehouse.commit(load_id, attempt, ["staff", "calls"])
    return staff.unionByName(calls)
