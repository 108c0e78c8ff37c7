"""CSV text in columns: splitting a landed line into fields, and quoting a value for output.

The format is comma-separated; a field may be double-quoted, with ``""`` inside
standing for one quote; an empty field is null.  Splitting uses built-in regular
expression functions, so it runs inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run with doubled inner quotes, or text without commas or quotes.  The
# repeats never give back what they matched, so long fields need no deep recursion.
_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'
_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_TOKEN = f",({_FIELD})"


def _c(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_well_formed(line: str | Column) -> Column:
    """True when the whole line is a comma-separated list of plain or quoted fields."""
    return _c(line).rlike(_LINE)


def csv_fields(line: str | Column) -> Column:
    """The line's fields, unquoted, with empty fields as null.

    Every field is preceded by a comma once one is prepended to the line, so each
    match of ``,field`` is one field and trailing empty fields are kept.  Lines
    that are not well formed still split, field by field as far as they match.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(_TOKEN), 1)

    def unquote(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))

    return F.transform(raw, unquote)


def csv_quote(value: str | Column) -> Column:
    """The value as CSV text: quoted, with inner quotes doubled, if it holds a comma, quote or line break.

    Null becomes the empty field.
    """
    v = _c(value).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(v.rlike('[,"\\r\\n]'), quoted).otherwise(v), F.lit(""))
