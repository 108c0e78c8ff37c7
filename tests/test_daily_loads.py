"""Whole-file loads, quarantine retries and the daily run, against plain statements of their rules."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from crewscore.loading import conflicts, daily, loader, retry, whole_files
from crewscore.plans.exposures import all_exposures
from crewscore.plans.reports import window_totals
from crewscore.plans.scores import trauma_score, window_counts
from crewscore.sources import tables
from tests import loading_reference as ref
from tests.test_loading import as_dicts, seeded

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture()
def warehouse(spark, sf001, scratch):
    return seeded(spark, scratch, tables.staff(spark, sf001), tables.calls(spark, sf001))


@pytest.fixture(scope="module")
def landed(spark, sf001):
    return tables.staff_lines(spark, sf001), tables.call_lines(spark, sf001)


def contents(warehouse, *names):
    return {name: sorted(map(repr, warehouse.read(name).collect())) for name in names}


def test_whole_files_follow_the_rules_line_by_line(spark, warehouse, landed):
    staff_ids = {r["moh_id"] for r in as_dicts(warehouse.read("staff"))}
    call_ids = {r["call_id"] for r in as_dicts(warehouse.read("calls"))}
    new_staff, staff_report = ref.load_whole_files(as_dicts(landed[0]), ref.STAFF, staff_ids)
    new_calls, call_report = ref.load_whole_files(as_dicts(landed[1]), ref.CALLS, call_ids, staff_ids | set(new_staff))
    expected = {("staff", *key): value for key, value in staff_report.items()}
    expected |= {("calls", *key): value for key, value in call_report.items()}

    report = whole_files.load_files_or_fail(warehouse, *landed, load_id="files").collect()
    assert {(r.kind, r.file_name, r.arrived_at): (r.loaded, r.appended, r.bad_lines, r.errors) for r in report} == expected
    assert len(report) == len(expected) and {r.loaded for r in report} == {True, False}
    assert {r["moh_id"]: r for r in as_dicts(warehouse.read_load("staff", "files"))} == new_staff
    assert {r["call_id"]: r for r in as_dicts(warehouse.read_load("calls", "files"))} == new_calls
    assert warehouse.read("calls_quarantine").count() == 0

    before = contents(warehouse, "staff", "calls")
    again = whole_files.load_files_or_fail(warehouse, *landed)
    assert again.agg(F.sum("appended")).first()[0] == 0
    assert contents(warehouse, "staff", "calls") == before


def test_one_bad_line_keeps_its_file_out(spark, scratch):
    """A contradiction counts although the key is stored; a file with a header only loads."""
    day = dt.datetime(2024, 12, 1)
    line = lambda name, number, text: (name, day, number, text)
    lines = spark.createDataFrame([
        line("a.csv", 1, "header"), line("a.csv", 2, "Lee,Ann,1,PCP,4,1"), line("a.csv", 3, "Lee,Ann,1,ACP,4,1"),
        line("b.csv", 1, "header"), line("b.csv", 2, "Roy,Ben,2,PCP,,"), line("b.csv", 3, "Roy,Ben,2,PCP,,"),
        line("c.csv", 1, "header"), line("d.csv", 1, "header"), line("d.csv", 2, "Roy,Ben,2,ACP,,")],
        "file_name string, arrived_at timestamp_ntz, line_no int, line string")
    warehouse = loader.Warehouse(spark, scratch)
    report = whole_files.load_files_or_fail(warehouse, lines, lines.limit(0)).collect()
    assert {(r.file_name, r.loaded, r.appended, r.bad_lines, *r.errors) for r in report} == {
        ("a.csv", False, 0, 1, "conflict"), ("b.csv", True, 1, 0), ("c.csv", True, 0, 0), ("d.csv", True, 0, 0)}
    assert [(r.moh_id, r.level) for r in warehouse.read("staff").collect()] == [(2, "PCP")]


def test_retry_accepts_calls_of_new_hires_once(spark, warehouse, landed):
    loader.load_calls(warehouse, landed[1])
    quarantine = as_dicts(warehouse.read("calls_quarantine"))
    stored = {r["call_id"]: r for r in as_dicts(warehouse.read("calls"))}
    loader.load_staff(warehouse, landed[0])
    roster = {r["moh_id"] for r in as_dicts(warehouse.read("staff"))}
    waits = lambda r: all(error.startswith("unknown_medic") for error in r["errors"])
    accepted, stays = ref.retry(filter(waits, quarantine), stored, ref.CALLS, roster)
    stays |= {(r["file_name"], r["arrived_at"], r["line_no"]): r["errors"] for r in quarantine if not waits(r)}

    result = retry.retry_quarantine(warehouse)
    assert accepted and {r["call_id"]: r for r in as_dicts(result.table("calls"))} == accepted
    current = lambda: {(r.file_name, r.arrived_at, r.line_no): r.errors for r in retry.quarantined(warehouse).collect()}
    assert current() == stays
    assert retry.retry_quarantine(warehouse).table("calls").count() == 0
    assert current() == stays
    assert loader.load_calls(warehouse, landed[1]).table("calls").count() == 0
    assert current() == stays


def test_alerts_survive_a_run_that_broke_off(spark, warehouse, landed, monkeypatch):
    score = lambda: trauma_score(all_exposures(warehouse.read("calls"), warehouse.read("staff"), AS_OF))
    totals = lambda: {(r.category, r.last_name, r.first_name): r.total_exposures for r in window_totals(score(), 3).collect()}
    before = totals()

    def crash(*_):
        raise RuntimeError("lost after the load")

    with monkeypatch.context() as broken:
        broken.setattr(daily, "refresh_score", crash)
        with pytest.raises(RuntimeError):
            daily.new_exposure_alerts(warehouse, *landed, AS_OF)
    alerts = daily.new_exposure_alerts(warehouse, *landed, AS_OF, run_id="monday").collect()
    after = totals()
    assert {(r.category, r.last_name, r.first_name): (r.previous_total, r.total_exposures) for r in alerts} == {
        person: (before.get(person, 0), total) for person, total in after.items() if total >= 3 > before.get(person, 0)}
    assert alerts
    assert sorted(daily.new_exposure_alerts(warehouse, *landed, AS_OF, run_id="monday").collect()) == sorted(alerts)
    assert daily.new_exposure_alerts(warehouse, *landed, AS_OF).count() == 0


def test_debriefs_list_new_calls_with_their_crews(spark, warehouse, landed):
    stored = {r.call_id for r in warehouse.read("calls").select("call_id").collect()}
    debriefs = daily.crew_debriefs(warehouse, *landed, AS_OF).collect()
    names = {r.moh_id: (r.last_name, r.first_name) for r in warehouse.read("staff").collect()}
    calls = {r.call_id: r for r in warehouse.read("calls").collect() if r.call_id not in stored}
    categories = {}
    for r in all_exposures(warehouse.read("calls"), warehouse.read("staff"), AS_OF).collect():
        categories.setdefault(r.call_id, set()).add(r.category)
    assert {r.call_id for r in debriefs} == set(calls) & set(categories) and len(debriefs) > 10
    for r in debriefs:
        call = calls[r.call_id]
        seats = {call.attending_paramedic_id, call.paramedic_2_id, call.paramedic_3_id} - {None}
        assert r.date_of_call == call.date_of_call and r.categories == sorted(categories[r.call_id])
        assert [tuple(medic) for medic in r.crew] == [(seat, *names[seat]) for seat in sorted(seats)]
    assert daily.crew_debriefs(warehouse, *landed, AS_OF).count() == 0


def test_conflicts_list_what_the_newest_line_says(spark, warehouse, landed):
    staff, calls = warehouse.read("staff"), warehouse.read("calls")
    found = conflicts.stored_value_conflicts(staff, calls, *landed).collect()
    roster = {r.moh_id for r in staff.collect()}
    expected = set()
    for name, frame, lines, fmt in (("paramedics", staff, landed[0], ref.STAFF), ("ambulance_calls", calls, landed[1], ref.CALLS)):
        newest = {}
        for line in sorted(as_dicts(lines.filter("line_no > 1")), key=lambda r: (r["arrived_at"], r["file_name"], r["line_no"])):
            typed, errors = ref.check(line, fmt, roster if name == "ambulance_calls" else None)
            if not errors:
                newest[typed[fmt.key]] = typed, line
        roster |= set(newest) if name == "paramedics" else set()
        for row in as_dicts(frame):
            typed, line = newest.get(row[fmt.key], (row, None))
            expected |= {(name, row[fmt.key], column, row[column] is None, typed[column] is None, line["line_no"])
                         for column in row if typed[column] != row[column]}
    assert {(r.table_name, r.key_value, r.column_name, r.stored_value is None, r.sent_value is None, r.line_no)
            for r in found} == expected
    assert len(found) == len(expected) > 10
    acuity = {r.call_id: str(r.ctas) for r in calls.collect()}
    assert all(r.stored_value == acuity[r.key_value] != r.sent_value for r in found if r.column_name == "ctas")


def test_calls_are_stored_by_month_and_windows_read_only_theirs(spark, warehouse, landed):
    before = {r.call_month: r["count"] for r in warehouse.calls_by_month().groupBy("call_month").count().collect()}
    months = {r.call_month: (r.stored_rows, r.added_rows) for r in daily.load_by_month(warehouse, *landed).collect()}
    assert {month: stored - added for month, (stored, added) in months.items() if stored > added} == before
    assert sum(added for _, added in months.values()) > 100
    again = {r.call_month: (r.stored_rows, r.added_rows) for r in daily.load_by_month(warehouse, *landed).collect()}
    assert again == {month: (stored, 0) for month, (stored, _) in months.items()}

    stored, staff = warehouse.calls_by_month(), warehouse.read("staff")
    score = trauma_score(all_exposures(warehouse.read("calls"), staff, AS_OF))
    counts = window_counts(stored, staff, AS_OF, 3)
    assert sorted(window_totals(counts, 3).collect()) == sorted(window_totals(score, 3).collect())
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*call_month#\d+ >= 2024-09-01", plan)
