"""Invariants and frequencies of the generated call history."""

import datetime as dt

import pytest

from crewscore.plans.synthetic import synthetic_calls
from crewscore.sources import tables

START, END = dt.date(2022, 1, 1), dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def generated(spark, sf001):
    staff = tables.staff(spark, sf001)
    df = synthetic_calls(spark, staff, tables.problem_codes(spark, sf001), 40_000, 7, START, END)
    return df.toPandas(), staff.toPandas(), tables.problem_codes(spark, sf001).toPandas()


def test_rows_ids_and_span(generated):
    calls, _, _ = generated
    assert len(calls) == 40_000 and calls.call_id.is_unique
    assert calls.date_of_call.min().date() >= START and calls.date_of_call.max().date() <= END


def test_crews_follow_the_rotation(generated):
    calls, staff, _ = generated
    platoon = dict(zip(staff.moh_id, staff.platoon))
    station = dict(zip(staff.moh_id, staff.station))
    seats = ["attending_paramedic_id", "paramedic_2_id", "paramedic_3_id"]
    for row in calls.itertuples():
        ids = [int(getattr(row, s)) for s in seats if getattr(row, s) == getattr(row, s)
               and getattr(row, s) is not None]
        on_duty = {2, 4} if (row.date_of_call.day // 4) % 2 == 0 else {1, 3}
        assert len(ids) == len(set(ids))
        assert all(platoon[i] in on_duty for i in ids)
        assert row.station == station[ids[0]]
    sizes = calls[seats].notna().sum(axis=1).value_counts(normalize=True)
    for size, share in ((1, 0.2), (2, 0.7), (3, 0.1)):
        assert abs(sizes[size] - share) <= 0.02


def test_codes_acuity_bypass_and_ages(generated):
    calls, _, codes = generated
    distinct = set(codes.problem_code)
    assert set(calls.problem_code) <= distinct
    counts = calls.problem_code.value_counts()
    expected = len(calls) / len(distinct)
    assert ((counts - expected).abs() <= 0.5 * expected).all()
    assert set(calls.ctas) <= {1, 2, 3, 4, 5}
    urgent = calls[calls.problem_code.isin([2.0, 66.0, 67.0]) & (calls.ctas <= 2)]
    assert set(calls[~calls.index.isin(urgent.index)].hospital_type) == {"Local"}
    assert abs((urgent.hospital_type == "Trauma Center").mean() - 0.5) <= 0.1
    assert calls.patient.notna().all() and calls.patient.str.contains(", ").all()
    birth = calls.date_of_birth.apply(lambda d: d)
    call_day = calls.date_of_call.dt.date
    assert (birth <= call_day).all()
    assert ((call_day - birth).apply(lambda x: x.days) <= 110 * 365.25).all()


def test_independent_of_partitioning(spark, sf001):
    staff = tables.staff(spark, sf001)
    codes = tables.problem_codes(spark, sf001)
    a = synthetic_calls(spark, staff.repartition(5), codes, 5_000, 3, START, END)
    b = synthetic_calls(spark, staff.coalesce(1), codes.repartition(3), 5_000, 3, START, END)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_synthetic_staff_mix(spark):
    from crewscore.plans.synthetic import synthetic_staff
    staff = synthetic_staff(spark, 8000, 11).toPandas()
    assert len(staff) == 8000 and staff.moh_id.is_unique
    assert staff.moh_id.between(19000, 35999).all()
    assert abs((staff.level == "PCP").mean() - 0.76) < 0.02
    shares = staff.station.value_counts(normalize=True)
    for station, weight in zip(range(1, 7), (2, 3, 3, 5, 4, 6)):
        assert abs(shares[station] - weight / 23) < 0.02
    assert set(staff.platoon) == {1, 2, 3, 4}
    assert staff.last_name.notna().all() and staff.first_name.notna().all()


def test_large_rosters_have_unique_ids(spark):
    from crewscore.plans.synthetic import synthetic_staff
    ids = synthetic_staff(spark, 100_000, 11).select("moh_id")
    assert ids.distinct().count() == 100_000


def test_read_csv_with_overrides(spark, scratch):
    import os
    from pyspark.sql import types as T
    from crewscore.sources.csv_read import read_csv
    path = os.path.join(scratch, "drop.csv")
    with open(path, "w") as f:
        # Made-up rows for the test.
        f.write('call_id,patient,date_of_birth,ctas\n1,"Jo ""J"", Doe",2001-02-03,2\n2,,2010-01-01,\n')
    df = read_csv(spark, path, {"date_of_birth": T.DateType()})
    rows = df.collect()
    assert dict(df.dtypes)["date_of_birth"] == "date" and dict(df.dtypes)["ctas"] == "int"
    assert rows[0].patient == 'Jo "J", Doe' and rows[1].patient is None and rows[1].ctas is None
