"""Every report with a SQL statement returns exactly the statement's rows (as multisets)."""

import collections
import decimal
import os

import duckdb
import pytest

from crewscore import jobs
from crewscore.plans import reference_sql

TABLES = ("paramedics", "ambulance_calls", "problem_codes", "call_extract_lines",
          "staff_extract_lines")


def _norm(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", reference_sql.available())
def test_report_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())
    result = _duck(folder).execute(reference_sql.statement(name))
    assert [c[0] for c in result.description] == df.columns
    want = collections.Counter(tuple(_norm(v) for v in r) for r in result.fetchall())
    assert got == want
