"""Every exposure report equals what a plain walk through the calls gives."""

import os
from collections import Counter

import pytest

from crewscore import jobs
from crewscore.sources import tables
from tests.report_reference import Service


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def service(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    rows = [[row.asDict() for row in read(spark, folder).collect()] for read in (tables.calls, tables.staff)]
    return folder, Service(*rows).reports()


@pytest.mark.parametrize("name", sorted(Service([], []).reports()))
def test_report(spark, service, name):
    folder, expected = service
    plain = lambda row: tuple(round(value, 9) if isinstance(value, float) else value for value in row)
    assert Counter(map(plain, getattr(jobs, name)(spark, folder).collect())) == Counter(map(plain, expected[name]()))
