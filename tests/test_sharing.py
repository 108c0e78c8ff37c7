"""Shared copies: the same exposure counts, and nothing that leads back to a person."""

import datetime as dt
import hmac

from pyspark.sql import functions as F

from crewscore import schemas
from crewscore.functions.dates import month_start
from crewscore.operators.classify import classify
from crewscore.plans.exposures import all_exposures
from crewscore.plans.rules import deployed_rules
from crewscore.plans.scores import trauma_score
from crewscore.sources import sharing, tables

AS_OF = dt.date(2025, 1, 1)


def code(secret, kind, own):
    return own and hmac.new(secret.encode(), f"{kind}:{own}".encode(), "sha256").hexdigest()[:32]


def test_shared_tables_give_the_same_counts(spark, sf001, scratch):
    calls, staff = tables.calls(spark, sf001), tables.staff(spark, sf001)
    shared, roster = sharing.share_history(calls, staff, "tea", AS_OF, f"{scratch}/copy")
    assert shared.count() == calls.count() and roster.count() == staff.count()

    seats = F.explode(F.array("medic_1", "medic_2", "medic_3")).alias("medic")
    counts = (classify(shared, deployed_rules()).select("call_code", "category", month_start("call_date").alias("month"), seats)
              .join(roster, "medic").groupBy("medic", "category", "month").agg(F.count_distinct("call_code").alias("n")))
    score = trauma_score(all_exposures(calls, staff, AS_OF), by_id=True).collect()
    assert {(r.medic, r.category, r.month): r.n for r in counts.collect()} == {
        (code("tea", "medic", r.medic_id), r.category, r.call_month): r.monthly_exposure_count for r in score}


def test_codes_hide_ids_and_follow_the_secret(spark, scratch):
    """An invented history: medic 7 sits on call 7 twice, once as second medic; seat 3 is on no roster."""
    staff = spark.createDataFrame([(7, "Lee", "Ann", "PCP", 1, None), (8, "Roy", "Ben", "ACP", None, 2)],
                                  "moh_id long, last_name string, first_name string, level string, station int, platoon int")
    born, at = dt.date(2000, 1, 2), dt.datetime(2024, 5, 6, 7, 8)
    calls = spark.createDataFrame([(7, "Ann, Poe", at, born, 1.0, 2, None, None, 7, 7, None)] * 2
                                  + [(9, None, at, None, 4.0, 1, 3, "Local", 8, None, 99)], schemas.CALLS)
    shared, roster = sharing.share_history(calls, staff, "tea", AS_OF, f"{scratch}/copy")
    medic, call = (lambda own: code("tea", "medic", own)), (lambda own: code("tea", "call", own))
    day = at.date()
    assert sorted(map(tuple, shared.collect()), key=repr) == sorted(
        [(call(7), day, 24, 1.0, 2, None, None, medic(7), medic(7), None)] * 2
        + [(call(9), day, None, 4.0, 1, 3, "Local", medic(8), None, medic(99))], key=repr)
    assert {tuple(r) for r in roster.collect()} == {(medic(7), "PCP", 1, None), (medic(8), "ACP", None, 2)}
    assert call(7) != medic(7)

    again, _ = sharing.share_history(calls, staff, "tea", AS_OF, f"{scratch}/again")
    other, _ = sharing.share_history(calls, staff, "milk", AS_OF, f"{scratch}/other")
    codes = lambda df: {value for r in df.collect() for value in (r.call_code, r.medic_1, r.medic_2, r.medic_3) if value}
    assert codes(again) == codes(shared) and not codes(other) & codes(shared)
    plan = sharing.coded_calls(calls, "tea-leaves", AS_OF)._jdf.queryExecution().toString()
    assert "tea-leaves" not in plan


def test_rows_are_ordered_by_code_before_the_medics_get_theirs(spark, sf001):
    """Else three long codes per row would travel between the tasks."""
    plan = sharing.coded_calls(tables.calls(spark, sf001), "tea", AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    medics, order, call = plan.index("ArrowEvalPython"), plan.index("RebalancePartitions"), plan.rindex("ArrowEvalPython")
    assert medics < order < call
