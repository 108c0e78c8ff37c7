"""Sort orders the dashboards rely on, and the shape of the flagship plan."""

import pytest

from crewscore import jobs


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001


def _plan(df):
    """The final physical plan after adaptive re-planning (the query must have run)."""
    plan = df._jdf.queryExecution().executedPlan()
    final = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return final.toString()


def test_monthly_report_order(spark, tables):
    rows = jobs.monthly_report(spark, tables).collect()
    keys = [(r.category, -r.total_exposure_count) for r in rows]
    assert keys == sorted(keys)


def test_top_staff_order_and_ties(spark, tables):
    rows = jobs.top_staff_by_category(spark, tables).collect()
    keys = [(r.category, r.rank_per_cat) for r in rows]
    assert keys == sorted(keys)
    assert all(r.rank_per_cat <= 5 for r in rows)


def test_rolling_top_order_and_limit(spark, tables):
    rows = jobs.rolling_top(spark, tables).collect()
    keys = [(r.category, -r.rolling_avg, r.last_name, r.first_name) for r in rows]
    assert keys == sorted(keys)
    per_cat = {}
    for r in rows:
        per_cat[r.category] = per_cat.get(r.category, 0) + 1
        assert r.full_name == f"{r.last_name}, {r.first_name}"
    assert all(n <= 10 for n in per_cat.values())


def test_rolling_for_staff_order(spark, tables):
    values = [r.rolling_avg for r in jobs.rolling_for_staff(spark, tables).collect()]
    assert values == sorted(values, reverse=True)


def test_station_share_order_nulls_first(spark, tables):
    stations = [r.station for r in jobs.station_share(spark, tables).collect()]
    nulls = [s for s in stations if s is None]
    rest = [s for s in stations if s is not None]
    assert stations == nulls + sorted(rest)


def test_acute_counts_order(spark, tables):
    values = [r.total_acute_ped for r in jobs.acute_pediatric_counts(spark, tables).collect()]
    assert values == sorted(values, reverse=True)


def test_station_mix_shares_add_up(spark, tables):
    from pyspark.sql import functions as F
    df = jobs.station_acuity_mix(spark, tables)
    sums = df.groupBy("ctas").agg(F.sum("percentage").alias("p")).collect()
    assert all(abs(r.p - 100.0) < 0.5 for r in sums)


def test_trauma_score_plan_is_jvm_only_and_scans_calls_once(spark, tables):
    df = jobs.trauma_score(spark, tables)
    df.collect()
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("ambulance_calls.parquet") == 1
    assert "BroadcastHashJoin" in plan


def test_calls_scan_reads_only_needed_columns(spark, tables):
    df = jobs.trauma_score(spark, tables)
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = [b for b in text.split("\n\n") if "ambulance_calls.parquet" in b and "ReadSchema" in b]
    assert blocks
    for block in blocks:
        schema = block.split("ReadSchema:")[1]
        assert "patient:" not in schema and "ctas" not in schema and "station" not in schema
        assert "call_id" in schema and "problem_code" in schema


def test_repartitioning_changes_no_result(spark, tables):
    from crewscore.plans import exposures, scores
    from crewscore.sources import tables as T
    calls, staff = T.calls(spark, tables), T.staff(spark, tables)
    a = scores.trauma_score(exposures.all_exposures(calls, staff, jobs.AS_OF))
    b = scores.trauma_score(exposures.all_exposures(calls.repartition(13), staff.repartition(3),
                                                    jobs.AS_OF))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_window_reports_bound_the_calls_scan_by_date(spark, tables):
    for report in (jobs.window_totals, jobs.rolling_top, jobs.service_average):
        df = report(spark, tables)
        df.collect()
        scans = [line for line in _plan(df).splitlines() if "ambulance_calls.parquet" in line]
        assert scans and all("GreaterThanOrEqual(date_of_call" in line for line in scans)
