"""Reading the service's tables from a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` per table.  Reads are lazy, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAFF_TABLE = "paramedics"
CALLS_TABLE = "ambulance_calls"
CALL_LINES_TABLE = "call_extract_lines"
STAFF_LINES_TABLE = "staff_extract_lines"
CODES_TABLE = "problem_codes"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAFF_TABLE)


def calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CALLS_TABLE)


def call_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CALL_LINES_TABLE)


def staff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAFF_LINES_TABLE)


def problem_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CODES_TABLE)


def register_views(spark: SparkSession, tables_dir: str,
                   names: tuple[str, ...] = (STAFF_TABLE, CALLS_TABLE, CALL_LINES_TABLE,
                                             STAFF_LINES_TABLE, CODES_TABLE)) -> None:
    """Registers each table as a temporary view under its own name, for ``spark.sql``."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def drop_views(spark: SparkSession, names: tuple[str, ...]) -> None:
    """Drops the named temporary views that exist."""
    for name in names:
        spark.catalog.dropTempView(name)
