"""The invented six-staff, eight-call service, checked against hand-worked results."""

import collections

import pytest

from crewscore.plans import exposures, pediatric, reports, scores, stations
from crewscore.operators.crew import crew_assignments
from tests import golden


@pytest.fixture(scope="module")
def inputs(spark):
    return golden.calls(spark), golden.staff(spark)


@pytest.fixture(scope="module")
def score(inputs):
    calls, staff = inputs
    return scores.trauma_score(exposures.all_exposures(calls, staff, golden.AS_OF)).cache()


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_crew_assignments_and_exposure_counts(inputs):
    calls, staff = inputs
    assert crew_assignments(calls, staff).count() == 15
    assert exposures.all_exposures(calls, staff, golden.AS_OF).count() == 17


def test_exposures_per_call(inputs):
    calls, staff = inputs
    ex = exposures.all_exposures(calls, staff, golden.AS_OF)
    per_call = collections.Counter(r.call_id for r in ex.collect())
    assert per_call == {1: 4, 2: 6, 4: 2, 5: 1, 6: 2, 8: 2}
    cats = {(r.call_id, r.category) for r in ex.collect()}
    assert (1, "Ped VSA") in cats and (1, "Traumatic VSA") in cats
    assert (2, "Trauma By-pass") in cats and (2, "Young Adult VSA") in cats
    assert not any(c == 3 for c, _ in cats)


def test_trauma_score_golden(score):
    assert rows(score) == collections.Counter(golden.SCORE_ROWS)


def test_window_totals_three_months(score):
    totals = {(r.category, r.last_name, r.first_name): r.total_exposures
              for r in reports.window_totals(score, 3).collect()}
    assert len(totals) == 11
    assert totals[("Ped VSA", "Adams", "Ann")] == 2
    assert totals[("Traumatic VSA", "Adams", "Ann")] == 2
    assert all(v == 1 for k, v in totals.items()
               if k not in {("Ped VSA", "Adams", "Ann"), ("Traumatic VSA", "Adams", "Ann")})


def test_station_share_ctas_1(inputs):
    calls, _ = inputs
    out = [tuple(r) for r in stations.station_share(calls, 1).collect()]
    assert out == [(1, 3, 75.0), (4, 1, 25.0)]


def test_service_median_and_staff_vs_median(score):
    med = {r.category: r.benchmark_value for r in reports.service_median(score, 3).collect()}
    assert med == {"Ped VSA": 1.0, "Trauma By-pass": 1.0, "Traumatic VSA": 1.0, "Young Adult VSA": 1.0}
    out = reports.staff_vs_median(score, "Baker, Bo", 3).collect()
    assert len(out) == 8
    bo = {r.category: r.benchmark_value for r in out if r.type == "Baker, Bo"}
    assert bo == {"Trauma By-pass": 0.0, "Ped VSA": 1.0, "Traumatic VSA": 1.0, "Young Adult VSA": 1.0}


def test_acute_pediatric_calls(inputs):
    calls, staff = inputs
    out = pediatric.acute_pediatric_calls(calls, staff, golden.AS_OF).collect()
    assert sorted(r.call_id for r in out) == [1, 4]
    first = [r for r in out if r.call_id == 1][0]
    assert (first.attending_last_name, first.paramedic_2_first_name) == ("Adams", "Bo")


def test_acute_pediatric_counts(inputs):
    calls, staff = inputs
    got = {(r.last_name, r.first_name): r.total_acute_ped
           for r in pediatric.acute_pediatric_counts(calls, staff, golden.AS_OF).collect()}
    assert got == {("Adams", "Ann"): 4, ("Baker", "Bo"): 3, ("Chen", "Cy"): 1, ("Adams", "Di"): 1,
                   ("Evans", "Ed"): 1}
    fixed = {(r.last_name, r.first_name): r.total_acute_ped
             for r in pediatric.acute_pediatric_counts(calls, staff, golden.AS_OF,
                                                       filter_all_seats=True).collect()}
    assert fixed == {("Adams", "Ann"): 2, ("Baker", "Bo"): 1, ("Adams", "Di"): 1}


def test_pediatric_vsa_counts(inputs):
    calls, staff = inputs
    got = {(r.last_name, r.first_name): r.total_acute_ped
           for r in pediatric.pediatric_vsa_counts(calls, staff, golden.AS_OF).collect()}
    assert got == {("Adams", "Ann"): 4, ("Baker", "Bo"): 3, ("Chen", "Cy"): 1, ("Adams", "Di"): 1}


def test_namesakes_merge_in_score_but_not_by_id(inputs):
    calls, staff = inputs
    ex = exposures.all_exposures(calls, staff, golden.AS_OF)
    by_name = scores.trauma_score(ex).filter("last_name = 'Chen'").collect()
    by_id = scores.trauma_score(ex, by_id=True).filter("last_name = 'Chen'").collect()
    assert all(r.monthly_exposure_count == 1 for r in by_name) and len(by_name) == 2
    assert sorted({r.medic_id for r in by_id}) == [19003, 19004] and len(by_id) == 4


def test_check_constraints_reports_every_reason(spark):
    import datetime as dt
    from crewscore import schemas
    from crewscore.plans.integrity import check_constraints
    # Made-up rows that break the stored tables' rules.
    staff = spark.createDataFrame([(1, None, "A" * 51, "PCP", 1, 1), (2, "Lee", "Ann", "ACP", 1, 1)],
                                  schemas.STAFF)
    calls = spark.createDataFrame([(9, "x" * 81, None, None, 1.0, None, None, "Trauma Center   ", 1, None, None)],
                                  schemas.CALLS)
    rows = {(r.table_name, r.key_value): r.errors for r in check_constraints(staff, calls).collect()}
    assert rows == {("paramedics", 1): ["missing:last_name", "too_long:first_name"],
                    ("ambulance_calls", 9): ["missing:ctas", "missing:date_of_call", "too_long:patient"]}


def test_exposure_streaks_hand_worked(spark):
    import datetime as dt
    from crewscore.plans.trends import exposure_streaks
    months = {"A": [4, 5, 6], "B": [3, 5, 6], "C": [6], "D": [5]}
    rows = [(name, "X", "Ped VSA", dt.date(2024, m, 1), 1) for name, ms in months.items() for m in ms]
    counts = spark.createDataFrame(rows, "last_name string, first_name string, category string, "
                                         "call_month date, monthly_exposure_count long")
    got = {r.last_name: r.streak_months for r in exposure_streaks(counts, 1).collect()}
    assert got == {"A": 3, "B": 2, "C": 1}
    assert {r.last_name for r in exposure_streaks(counts, 3).collect()} == {"A"}


def test_last_exposure_hand_worked(inputs):
    from crewscore.plans.trends import last_exposure
    calls, staff = inputs
    rows = last_exposure(exposures.all_exposures(calls, staff, golden.AS_OF), golden.AS_OF).collect()
    ann = [r for r in rows if r.medic_id == 19001 and r.category == "Traumatic VSA"][0]
    assert (str(ann.last_exposure_date), ann.total_exposures, ann.days_since_last) == ("2024-06-15", 3, 15)
