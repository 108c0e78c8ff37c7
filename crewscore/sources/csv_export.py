"""Writing stored tables back out as headed CSV extracts in the source systems' formats."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewscore import schemas
from crewscore.functions.csvtext import csv_quote
from crewscore.loading.extracts import CALL_FORMAT, STAFF_FORMAT, ExtractFormat

# Text formats of the dispatch and roster systems.
DATE_FORMAT = "yyyy-MM-dd"
EXTRACT_LIST = "_extracts"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def as_text(column: str, data_type: T.DataType) -> Column:
    """A column as the extract writes it.

    Dates are yyyy-mm-dd; timestamps yyyy-mm-ddThh:mm:ss with a six-digit
    fraction only when it is not zero; decimals the shortest text that reads back
    as the same double, with a digit after the point and no exponent (45.0,
    0.0001); integers plain digits.
    """
    c = F.col(column)
    if isinstance(data_type, T.DateType):
        return F.date_format(c, DATE_FORMAT)
    if isinstance(data_type, T.TimestampNTZType):
        fraction = F.date_format(c, "SSSSSS")
        return F.concat(F.date_format(c, TIMESTAMP_FORMAT),
                        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")))
    if isinstance(data_type, T.DoubleType):
        return plain_decimal(c.cast("string"))
    return c.cast("string")


def plain_decimal(text: Column) -> Column:
    """A double's shortest text such as 1.25E7 or 1.0E-4 without its exponent."""
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, whole = F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)
    fraction = F.regexp_replace(F.regexp_extract(text, pattern, 3), "^0$", "")
    power = F.regexp_extract(text, pattern, 4).try_cast("int")
    filled = F.rpad(fraction, power, "0")
    after = F.coalesce(F.nullif(F.substring(fraction, power + 1, F.length(fraction)), F.lit("")), F.lit("0"))
    large = F.concat(sign, whole, filled, F.lit("."), after)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), whole, fraction)
    return F.when(~text.contains("E"), text).when(power > 0, large).otherwise(small)


def extract_text(df: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """The table's columns as text, in the extract's header order; other columns dropped."""
    types = schemas.field_types(fmt.schema)
    return df.select(*[as_text(c, types[c]).alias(c) for c in fmt.header])


def write_extract(df: DataFrame, fmt: ExtractFormat, folder: str) -> str:
    """Writes the table as headed CSV files into ``folder``, in place of an earlier extract there.

    A value holding a comma, quote or line break is quoted with inner quotes doubled; nothing
    else is quoted, spaces and case are kept, null is the empty field.

    Every extract has a subfolder of its own, which the folder's list names once it is complete:
    ``current_extract`` always finds a whole one.  Nothing is removed, neither other files nor the
    extracts that this one replaces.  Returns the subfolder.
    """
    spark = df.sparkSession
    path = f"{folder.rstrip('/')}/{fmt.kind}-{uuid.uuid4().hex}"
    (extract_text(df, fmt).write.mode("errorifexists")
     .csv(path, header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
          ignoreTrailingWhiteSpace=False, emptyValue="", encoding="UTF-8"))
    number = F.coalesce(F.max("number"), F.lit(0)) + 1
    (_extracts(spark, folder).agg(number.alias("number"))
     .select(F.lit(fmt.kind).alias("kind"), F.lit(path.rsplit("/", 1)[1]).alias("name"), "number")
     .coalesce(1).write.mode("append").json(f"{folder.rstrip('/')}/{EXTRACT_LIST}"))
    return path


def _extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's list of complete extracts; empty before the first."""
    schema = "kind string, name string, number long"
    try:
        return spark.read.schema(schema).json(f"{folder.rstrip('/')}/{EXTRACT_LIST}")
    except AnalysisException:
        return spark.range(0).select(F.lit("").alias("kind"), F.lit("").alias("name"), F.col("id").alias("number"))


def current_extract(spark: SparkSession, fmt: ExtractFormat, folder: str) -> str | None:
    """The subfolder that holds the folder's newest complete extract of this kind."""
    newest = _extracts(spark, folder).filter(F.col("kind") == fmt.kind).agg(F.max_by("name", "number")).first()[0]
    return newest and f"{folder.rstrip('/')}/{newest}"


def data_lines(df: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """The table's rows as the extract's data lines; one with a line break inside stays one."""
    return extract_text(df, fmt).select(F.concat_ws(",", *[csv_quote(c) for c in fmt.header]).alias("line"))


def export_calls(calls: DataFrame, path: str) -> DataFrame:
    write_extract(calls, CALL_FORMAT, path)
    return data_lines(calls, CALL_FORMAT)


def export_staff(staff: DataFrame, path: str) -> DataFrame:
    write_extract(staff, STAFF_FORMAT, path)
    return data_lines(staff, STAFF_FORMAT)
