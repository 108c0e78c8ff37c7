"""The loader against a row-by-row Python statement of its rules, and its edge cases."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crewscore import schemas
from crewscore.loading import loader
from crewscore.loading.extracts import CALL_FORMAT, cast_lines
from crewscore.sources import tables
from crewscore.sources.warehouse import Warehouse, new_attempt
from tests import golden
from tests import loading_reference as ref


def seeded(spark, folder, staff_df, calls_df):
    warehouse = Warehouse(spark, folder)
    warehouse.create_tables()
    attempt = new_attempt()
    warehouse.stage("staff", staff_df, "seed", attempt)
    warehouse.stage("calls", calls_df, "seed", attempt)
    warehouse.commit("seed", attempt, ["staff", "calls"])
    return warehouse


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def sf001_load(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("wh"))
    staff_df, calls_df = tables.staff(spark, sf001), tables.calls(spark, sf001)
    warehouse = seeded(spark, folder, staff_df, calls_df)
    result = loader.load_all(warehouse, tables.staff_lines(spark, sf001), tables.call_lines(spark, sf001))
    return warehouse, result


@pytest.mark.parametrize("variant", ["sf0.01", "odd"])
def test_load_all_matches_row_by_row_rules(spark, data_root, variant, tmp_path_factory):
    sf001 = os.path.join(data_root, variant)
    if not os.path.isdir(sf001):
        pytest.skip(f"no {variant} tables")
    warehouse = seeded(spark, str(tmp_path_factory.mktemp("wh-" + variant)),
                       tables.staff(spark, sf001), tables.calls(spark, sf001))
    result = loader.load_all(warehouse, tables.staff_lines(spark, sf001), tables.call_lines(spark, sf001))
    staff_rows = as_dicts(tables.staff(spark, sf001))
    stored_ids = {r["moh_id"] for r in staff_rows}
    stored_calls = {r["call_id"] for r in as_dicts(tables.calls(spark, sf001).select("call_id"))}
    s_acc, s_q, s_status = ref.load(as_dicts(tables.staff_lines(spark, sf001)), ref.STAFF, stored_ids)
    roster = stored_ids | set(s_acc)
    c_acc, c_q, c_status = ref.load(as_dicts(tables.call_lines(spark, sf001)), ref.CALLS, stored_calls, roster)

    got_staff = {r["moh_id"]: r for r in as_dicts(result.table("staff"))}
    assert got_staff == s_acc
    got_calls = {r["call_id"]: r for r in as_dicts(result.table("calls"))}
    assert got_calls == c_acc
    got_sq = {(r["file_name"], r["arrived_at"], r["line_no"]): r["errors"]
              for r in as_dicts(result.table("staff_quarantine"))}
    assert got_sq == s_q
    got_cq = {(r["file_name"], r["arrived_at"], r["line_no"]): r["errors"]
              for r in as_dicts(result.table("calls_quarantine"))}
    assert got_cq == c_q

    report = as_dicts(result.table("load_report"))
    for r in report:
        assert r["accepted"] + r["skipped"] + r["quarantined"] == r["data_lines"]
        status = c_status if r["kind"] == "calls" else s_status
        mine = collections.Counter(v for k, v in status.items() if k[:2] == (r["file_name"], r["arrived_at"]))
        assert (mine["accepted"], mine["skipped"], mine["quarantined"]) == (
            r["accepted"], r["skipped"], r["quarantined"])


def test_rerun_stores_nothing_new(spark, sf001_load, sf001):
    warehouse, _ = sf001_load
    before = {n: warehouse.read(n).count() for n in ("staff", "calls", "staff_quarantine", "calls_quarantine")}
    again = loader.load_all(warehouse, tables.staff_lines(spark, sf001), tables.call_lines(spark, sf001))
    after = {n: warehouse.read(n).count() for n in before}
    assert after == before
    assert again.table("calls").count() == 0
    report = again.table("load_report").collect()
    assert sum(r.accepted for r in report) == 0


def test_load_calls_without_new_hires_quarantines_their_calls(spark, sf001, tmp_path_factory, sf001_load):
    _, with_hires = sf001_load
    folder = str(tmp_path_factory.mktemp("wh2"))
    warehouse = seeded(spark, folder, tables.staff(spark, sf001), tables.calls(spark, sf001))
    alone = loader.load_calls(warehouse, tables.call_lines(spark, sf001))
    assert alone.table("calls").count() < with_hires.table("calls").count()
    reasons = {e for r in alone.table("calls_quarantine").collect() for e in r.errors}
    assert "unknown_medic:paramedic_2_id" in reasons


CALL_1 = ('1,"P, One",2014-03-01,2024-06-05T08:00:00,1.0,1,1,Local,19001,19002,')


def _variant(call_id, **changes):
    fields = CALL_1.replace('"P, One"', "PATIENT").split(",")
    values = dict(zip(schemas.CALL_HEADER, fields))
    values["call_id"] = str(call_id)
    values.update(changes)
    line = ",".join(values[c] for c in schemas.CALL_HEADER)
    return line.replace("PATIENT", values.get("patient_text", '"P, One"'))


def test_malformed_call_cases(spark, tmp_path_factory):
    header = ",".join(schemas.CALL_HEADER)
    cases = [
        (_variant(101, ctas="high"), ["bad_value:ctas"]),
        (_variant(102, date_of_birth="2024-02-30"), ["bad_value:date_of_birth"]),
        (_variant(103, station="3000000000"), ["bad_value:station"]),
        (_variant(104, date_of_call=""), ["missing:date_of_call"]),
        (_variant(105, hospital_type="Regional Trauma C"), ["too_long:hospital_type"]),
        (_variant(106, paramedic_3_id="99999"), ["unknown_medic:paramedic_3_id"]),
        (_variant(107) + ",", ["malformed"]),
        (_variant(108)[:-1].rsplit(",", 1)[0], ["malformed"]),
        (_variant(109, paramedic_2_id=""), None),
        (_variant(110).replace('"P, One"', '"Jo ""J"", Doe"'), None),
        (_variant(1), "skipped"),
        (_variant(111), None),
        (_variant(111), "skipped"),
        (_variant(112), None),
        (_variant(112, ctas="2"), ["conflict"]),
        (_variant(113, ctas=" 3 "), None),
    ]
    arrived = dt.datetime(2024, 7, 1, 2, 0)
    rows = [("call_list_c001_20240701.csv", arrived, 1, header)]
    rows += [("call_list_c001_20240701.csv", arrived, i + 2, line) for i, (line, _) in enumerate(cases)]
    lines = spark.createDataFrame(rows, schemas.EXTRACT_LINES)
    warehouse = seeded(spark, str(tmp_path_factory.mktemp("wh3")), golden.staff(spark), golden.calls(spark))
    result = loader.load_calls(warehouse, lines)
    quarantined = {r.line_no: r.errors for r in result.table("calls_quarantine").collect()}
    accepted = {r.call_id: r for r in result.table("calls").collect()}
    for i, (line, expected) in enumerate(cases):
        line_no = i + 2
        if isinstance(expected, list):
            assert quarantined.get(line_no) == expected, line
        elif expected is None:
            assert line_no not in quarantined, line
    assert set(accepted) == {109, 110, 111, 112, 113}
    assert accepted[110].patient == 'Jo "J", Doe'
    assert accepted[113].ctas == 3
    assert accepted[109].paramedic_2_id is None
    stored_1 = [r for r in warehouse.read("calls").collect() if r.call_id == 1]
    assert len(stored_1) == 1 and stored_1[0].patient == "P, One"


def test_cast_lines_keeps_every_line(spark, sf001):
    lines = tables.call_lines(spark, sf001)
    out = cast_lines(lines, CALL_FORMAT)
    assert out.count() == lines.filter("line_no > 1").count()
    bad = out.filter(F.col("ctas").isNull()).count()
    assert bad > 0


def test_split_quarantine_partitions_the_lines(spark, sf001):
    from crewscore.loading.loader import split_quarantine
    lines = tables.call_lines(spark, sf001)
    valid, rejected = split_quarantine(lines, CALL_FORMAT, tables.staff(spark, sf001).select("moh_id"))
    assert valid.count() + rejected.count() == lines.filter("line_no > 1").count()
    assert rejected.filter(F.size("errors") == 0).count() == 0


def test_views_register_and_drop(spark, sf0001):
    tables.register_views(spark, sf0001)
    assert spark.sql("SELECT count(*) AS n FROM paramedics").collect()[0].n > 0
    tables.drop_views(spark, ("paramedics",))
    assert not spark.catalog.tableExists("paramedics")


def _made_up_line(call_id, **changes):
    """A call line for these tests; names and IDs are made up."""
    values = {"call_id": call_id, "patient": '"Lee, Ann"', "date_of_birth": "2010-05-05",
              "date_of_call": "2024-06-01T10:00:00", "problem_code": "2.0", "ctas": "1",
              "station": "4", "hospital_type": "Local", "attending_paramedic_id": "19001",
              "paramedic_2_id": "", "paramedic_3_id": ""} | changes
    return ",".join(str(values[c]) for c in schemas.CALL_HEADER)


def _load_made_up(spark, tmp_path_factory, rows):
    warehouse = seeded(spark, str(tmp_path_factory.mktemp("wh4")), golden.staff(spark), golden.calls(spark))
    result = loader.load_calls(warehouse, spark.createDataFrame(rows, schemas.EXTRACT_LINES))
    return ({r.call_id: r for r in result.table("calls").collect()},
            {r.line_no: r.errors for r in result.table("calls_quarantine").collect()})


def test_fields_bind_by_the_fixed_header_whatever_line_one_says(spark, tmp_path_factory):
    arrived = dt.datetime(2024, 7, 2, 2, 0)
    rows = [("odd.csv", arrived, 1, "patient,call_id"), ("odd.csv", arrived, 2, _made_up_line(201)),
            ("none.csv", arrived, 2, _made_up_line(202)), ("none.csv", arrived, 3, _made_up_line(203))]
    accepted, quarantined = _load_made_up(spark, tmp_path_factory, rows)
    assert set(accepted) == {201, 202, 203} and not quarantined
    assert (accepted[201].patient, accepted[201].station) == ("Lee, Ann", 4)


def test_values_are_kept_exactly_and_must_fit(spark, tmp_path_factory):
    arrived, odd = dt.datetime(2024, 7, 2, 2, 0), "a\u0085b\u2028c\rd"
    lines = [_made_up_line(301, patient=f'"{odd}"'), _made_up_line(302, patient=f'"{"x" * 100_000}"'),
             _made_up_line(303, problem_code="1e999"), _made_up_line(304, date_of_call="2024-06-01T10:00:00.123456789"),
             _made_up_line(305) + "," * 20_000]
    accepted, quarantined = _load_made_up(
        spark, tmp_path_factory, [("f.csv", arrived, at, line) for at, line in enumerate(lines, 2)])
    assert set(accepted) == {301, 304} and accepted[301].patient == odd
    assert accepted[304].date_of_call == dt.datetime(2024, 6, 1, 10, 0, 0, 123456)
    assert quarantined == {3: ["too_long:patient"], 4: ["bad_value:problem_code"], 6: ["malformed"]}


def test_csv_files_load_as_they_land(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("drops")
    lines = ["header", _made_up_line(401), "", _made_up_line(402), _made_up_line(401)]
    (folder / "call_list_a.csv").write_bytes(b"\xef\xbb\xbf" + "\r\n".join(lines).encode() + b"\r\n")
    (folder / "call_list_b.csv").write_bytes("\n".join(["header", _made_up_line(403)]).encode())
    (folder / "staff_list_a.csv").write_bytes(b"header\nRoe,Sam,19555,PCP,3,1\n")
    for at, path in enumerate(sorted(folder.iterdir())):
        os.utime(path, (1_700_000_000 + at, 1_700_000_000 + at))
    warehouse = seeded(spark, str(tmp_path_factory.mktemp("wh5")), golden.staff(spark), golden.calls(spark))
    rows = loader.load_csv_folder(warehouse, str(folder)).collect()
    assert {(r.call_id, r.file_name, r.line_no) for r in rows} == {
        (401, "call_list_a.csv", 2), (402, "call_list_a.csv", 4), (403, "call_list_b.csv", 2)}
    assert [r.line_no for r in warehouse.read("calls_quarantine").collect()] == [3]
    assert warehouse.read("staff").filter("moh_id = 19555").count() == 1
    assert loader.load_csv_folder(warehouse, str(folder)).count() == 0
