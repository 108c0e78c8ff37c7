"""Stored dashboard reports and staff postings after a load, against the single reports and plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crewscore.loading import dashboard, postings
from crewscore.plans import reports, stations
from crewscore.plans.exposures import all_exposures
from crewscore.sources import tables
from tests import loading_reference as ref
from tests.test_loading import as_dicts, seeded

AS_OF = dt.date(2025, 1, 1)


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def warehouse(spark, sf001, scratch):
    return seeded(spark, scratch, tables.staff(spark, sf001), tables.calls(spark, sf001))


@pytest.fixture(scope="module")
def landed(spark, sf001):
    return tables.staff_lines(spark, sf001), tables.call_lines(spark, sf001)


def test_every_setting_equals_its_report(spark, warehouse, landed, monkeypatch):
    assert dashboard.current_reports(warehouse) is None
    counts = {(r.report, r.setting): r.row_count for r in dashboard.refresh_dashboard(warehouse, *landed, AS_OF).collect()}
    assert len(counts) == 45
    stored = dashboard.current_reports(warehouse)
    score, calls = warehouse.read("trauma_score").persist(), warehouse.read("calls")
    plain = {(name, None): getattr(reports, name)(score) for name in
             ("monthly_report", "top_staff_by_category", "staff_options", "category_options")}
    plain |= {(name, months): getattr(reports, name)(score, months) for months in (1, 3, 12)
              for name in ("window_totals", "rolling_top", "service_median")}
    plain |= {("station_share", level): stations.station_share(calls, level) for level in (1, 5)}
    for (name, setting), report in plain.items():
        own = stored[name].filter(F.col("setting").eqNullSafe(F.lit(setting))).select(*report.columns)
        assert rows(own) == rows(report), (name, setting)
        assert counts[name, setting] == report.count()
    before = {name: rows(report) for name, report in stored.items()}

    def crash(*_):
        raise RuntimeError("lost while writing")

    with monkeypatch.context() as broken:
        broken.setattr(dashboard.stations, "station_acuity_mix", crash)
        with pytest.raises(RuntimeError):
            dashboard.refresh_dashboard(warehouse, *landed, AS_OF)
    assert {name: rows(report) for name, report in dashboard.current_reports(warehouse).items()} == before
    dashboard.refresh_dashboard(warehouse, *landed, AS_OF)
    assert {name: rows(report) for name, report in dashboard.current_reports(warehouse).items()} == before
    score.unpersist()


def test_reports_without_calls_are_listed_as_empty(spark, scratch, sf001, landed):
    staff = tables.staff(spark, sf001)
    warehouse = seeded(spark, scratch, staff, tables.calls(spark, sf001).limit(0))
    counts = dashboard.refresh_dashboard(warehouse, *(lines.limit(0) for lines in landed), AS_OF).collect()
    assert len(counts) == 45 and all(r.row_count == 0 for r in counts)


def test_postings_follow_the_snapshots(spark, warehouse, landed):
    found = postings.staff_postings(warehouse, *landed, AS_OF).collect()
    entries = {r["moh_id"]: {None: (r["level"], r["station"], r["platoon"])} for r in as_dicts(warehouse.read("staff"))}
    order = lambda r: (r["arrived_at"], r["file_name"], r["line_no"])
    for line in sorted(as_dicts(landed[0].filter("line_no > 1")), key=order):
        typed, errors = ref.check(line, ref.STAFF, None)
        if not errors:
            entries[typed["moh_id"]][line["arrived_at"]] = (typed["level"], typed["station"], typed["platoon"])
    attended = {}
    day = {r.call_id: r.date_of_call for r in warehouse.read("calls").collect()}
    for r in all_exposures(warehouse.read("calls"), warehouse.read("staff"), AS_OF).collect():
        attended.setdefault(r.medic_id, set()).add(r.call_id)
    expected = set()
    for medic, own in entries.items():
        runs = []
        for start, place in own.items():
            if not runs or runs[-1][1] != place:
                runs.append((start, place))
        for number, (start, place) in enumerate(runs, 1):
            end = runs[number][0] if number < len(runs) else None
            calls = sum((start is None or day[c] >= start) and (end is None or day[c] < end) for c in attended.get(medic, ()))
            expected.add((medic, number, *place, start, end, calls))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(r.posting_no > 1 and r.exposure_calls for r in found)
