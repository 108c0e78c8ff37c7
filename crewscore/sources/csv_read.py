"""Reading headed CSV files into DataFrames, for exploration outside the loader."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, overrides: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """A headed CSV file or folder with inferred types; an empty field is null.

    ``overrides`` forces chosen columns to a type (for example ``date_of_birth``
    as a date).  Inference reads the data once more; production loads use the
    loader's fixed formats instead.  Doubled quotes inside quoted fields stand
    for one quote.
    """
    options = {"header": True, "escape": '"', "inferSchema": True}
    inferred = spark.read.options(**options).csv(path).schema
    if not overrides:
        return spark.read.schema(inferred).options(header=True, escape='"').csv(path)
    fields = [T.StructField(f.name, overrides.get(f.name, f.dataType), True) for f in inferred.fields]
    return spark.read.schema(T.StructType(fields)).options(header=True, escape='"').csv(path)


def scan(spark: SparkSession, name: str) -> DataFrame:
    """A registered table or temporary view, read whole."""
    return spark.table(name)
