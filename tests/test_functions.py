"""Column functions against plain-Python statements of the same rules."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from crewscore.functions.dates import completed_years, month_start
from crewscore.functions.names import full_name
from pyspark.sql import functions as F

dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2030, 12, 31))


def _years(birth, on):
    return on.year - birth.year - ((on.month, on.day) < (birth.month, birth.day))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=50, max_size=200))
def test_completed_years(spark, pairs):
    df = spark.createDataFrame(pairs, "b date, a date")
    got = [r.y for r in df.select(completed_years("b", F.col("a")).alias("y")).collect()]
    assert got == [_years(b, a) for b, a in pairs]


def test_completed_years_edges(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2018, 2, 28)), (dt.date(2000, 2, 29), dt.date(2018, 3, 1)),
            (dt.date(2007, 1, 1), dt.date(2025, 1, 1)), (dt.date(2025, 6, 1), dt.date(2025, 1, 1)),
            (None, dt.date(2025, 1, 1))]
    df = spark.createDataFrame(rows, "b date, a date")
    got = [r.y for r in df.select(completed_years("b", F.col("a")).alias("y")).collect()]
    assert got == [17, 18, 18, -1, None]


def _half_up(num, den, places=1):
    q = Fraction(num, den) * 10 ** places
    whole = q.numerator // q.denominator
    if q - whole >= Fraction(1, 2):
        whole += 1
    return whole / 10 ** places


def test_month_start_and_full_name(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59, 59), "Lee ", "Ann"), (None, None, "X")],
                               "ts timestamp_ntz, l string, f string")
    rows = df.select(month_start("ts").alias("m"), full_name("l", "f").alias("n")).collect()
    assert rows[0].m == dt.date(2024, 2, 1) and rows[0].n == "Lee , Ann"
    assert rows[1].m is None and rows[1].n is None
