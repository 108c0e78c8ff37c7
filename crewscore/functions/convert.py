"""Strict conversion of landed text to typed values: a value that does not convert is null.

Integers and decimals may carry surrounding spaces and must fit their type.
Dates must be real calendar dates written yyyy-mm-dd; timestamps are
yyyy-mm-ddThh:mm:ss with an optional fraction, cut to microseconds, and no zone.
Decimals are plain or exponent notation; NaN and values too large for a double are
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
_MICROSECONDS = len("yyyy-mm-ddThh:mm:ss.ffffff")


def convert(text: Column, data_type: T.DataType) -> Column:
    """``text`` converted to ``data_type``; null when absent or not convertible."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return text.try_cast(data_type)
    if isinstance(data_type, T.DoubleType):
        value = text.try_cast(data_type)
        return F.when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(_DATE), text.try_cast(data_type))
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP), F.substring(text, 1, _MICROSECONDS).try_cast(data_type))
    raise TypeError(f"no conversion to {data_type.simpleString()}")
