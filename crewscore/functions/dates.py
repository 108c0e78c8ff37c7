"""Date expressions: completed years of age and calendar months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal from an ISO string or a date, or a Column unchanged."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def completed_years(birth: str | Column, on: str | dt.date | Column) -> Column:
    """Completed years from ``birth`` to ``on``.

    The year difference, minus one when ``on``'s month and day come before the
    birth's.  Someone born on 29 February turns a year older on 1 March in common
    years.  Null for a null birth date and negative for a birth after ``on``.
    """
    birth = F.col(birth) if isinstance(birth, str) else birth
    on = as_date(on) if not isinstance(on, Column) else on
    before_birthday = (F.month(on) * 100 + F.dayofmonth(on)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return (F.year(on) - F.year(birth) - before_birthday.cast("int")).cast("int")


def month_start(value: str | Column) -> Column:
    """First day of the value's month, as a date."""
    value = F.col(value) if isinstance(value, str) else value
    return F.trunc(value.cast("date"), "month")
