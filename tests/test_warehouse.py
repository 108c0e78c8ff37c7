"""Visibility rules of the warehouse: only committed attempts are read."""

import datetime as dt
from types import SimpleNamespace

from crewscore import schemas
from crewscore.sources.warehouse import Warehouse, new_attempt
from tests import golden


def score_rows(spark, count):
    return spark.createDataFrame([("Lee", "Ann", "Ped VSA", dt.date(2024, 1, 1), count, 1.0, 1)],
                                 schemas.TRAUMA_SCORE)


def test_uncommitted_attempts_stay_invisible(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    staff = golden.staff(spark)
    warehouse.stage("staff", staff, "first", "crashed")
    assert warehouse.read("staff").count() == 0
    warehouse.stage("staff", staff, "first", "retry")
    warehouse.commit("first", "retry", ["staff"])
    assert warehouse.read("staff").count() == staff.count()
    assert warehouse.read_load("staff", "first").count() == staff.count()
    assert warehouse.read_staged("staff", "crashed").count() == staff.count()
    assert warehouse.is_committed("first") and not warehouse.is_committed("second")


def test_snapshot_tables_show_the_latest_version(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    assert warehouse.newest("trauma_score") is None
    warehouse.replace("trauma_score", score_rows(spark, 1))
    warehouse.replace("trauma_score", score_rows(spark, 2))
    attempt = new_attempt()
    warehouse.stage("trauma_score", score_rows(spark, 3), "half-written", attempt)
    rows = warehouse.read("trauma_score").collect()
    assert [r.monthly_exposure_count for r in rows] == [2]


def test_the_newest_version_is_the_last_commit_whatever_the_clock_says(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    warehouse.replace("trauma_score", score_rows(spark, 1))

    earlier = SimpleNamespace(datetime=SimpleNamespace(now=lambda: dt.datetime(2001, 1, 1)))
    monkeypatch.setattr("crewscore.sources.warehouse.dt", earlier)
    warehouse.replace("trauma_score", score_rows(spark, 2))
    assert [r.monthly_exposure_count for r in warehouse.read("trauma_score").collect()] == [2]


def test_appends_accumulate(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    calls = golden.calls(spark)
    for load in ("a", "b"):
        before = warehouse.read("calls").count()
        attempt = new_attempt()
        warehouse.stage("calls", calls, load, attempt)
        warehouse.commit(load, attempt, ["calls"])
        assert warehouse.read_load("calls", load).count() == calls.count()
        assert warehouse.read("calls").count() == before + calls.count()
    assert warehouse.read("calls").count() == 2 * calls.count()
    assert warehouse.read("calls", loads=lambda load: load == "b").count() == calls.count()
    assert warehouse.read_since("calls", 1).count() == calls.count()
    assert warehouse.committed("") == {"a", "b"} and warehouse.committed("b") == {"b"}


def test_create_tables_keeps_existing_rows(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    attempt = new_attempt()
    warehouse.stage("staff", golden.staff(spark), "seed", attempt)
    warehouse.commit("seed", attempt, ["staff"])
    warehouse.create_tables()
    assert warehouse.read("staff").count() == len(golden.STAFF_ROWS)


def test_several_loads_of_an_attempt_are_committed_in_one_write(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    files = len(warehouse.commits().inputFiles())
    warehouse.stage("staff", golden.staff(spark), "second", "attempt")
    warehouse.commit("zeroth", "other", ["staff"])
    warehouse.commit(["first", "second"], "attempt", ["staff"])
    assert [row.load_id for row in warehouse.commits().orderBy("number").collect()] == ["zeroth", "first", "second"]
    assert warehouse.next_number() == 4 and len(warehouse.commits().inputFiles()) == files + 2
    assert warehouse.read_load("staff", "second").count() == golden.staff(spark).count()
