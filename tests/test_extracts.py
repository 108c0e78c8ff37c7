"""CSV export round trips, the strict roster read, and splitting landed lines."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crewscore import jobs, schemas
from crewscore.functions.csvtext import csv_fields, is_well_formed
from crewscore.loading.extracts import CALL_FORMAT, STAFF_FORMAT, strict_lines, typed_lines
from crewscore.sources import csv_export, tables


def _as_lines(df, fmt):
    """Exported data lines as one landed delivery, headed by the format's header line."""
    arrived = dt.datetime(2025, 1, 1)
    header = df.sparkSession.createDataFrame([("f.csv", arrived, 1, ",".join(fmt.header))],
                                             schemas.EXTRACT_LINES)
    data = df.select(F.lit("f.csv").alias("file_name"), F.lit(arrived).alias("arrived_at"),
                     F.lit(2).alias("line_no"), "line")
    return header.unionByName(data)


def _written(spark, fmt, folder):
    """The current extract's records, as any CSV reader sees them; every file has its header."""
    path, records = csv_export.current_extract(spark, fmt, folder), []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8", newline="") as file:
                header, *rows = csv.reader(file)
            assert tuple(header) == fmt.header
            records += rows
    return records


def test_written_calls_read_back_as_the_table(spark, sf001, scratch):
    calls = tables.calls(spark, sf001)
    lines = csv_export.export_calls(calls, scratch)
    assert sorted(_written(spark, CALL_FORMAT, scratch)) == sorted(next(csv.reader([r.line])) for r in lines.collect())
    back = typed_lines(_as_lines(lines, CALL_FORMAT), CALL_FORMAT).select(*CALL_FORMAT.columns)
    assert back.exceptAll(calls).count() == 0 and calls.exceptAll(back).count() == 0


def test_written_roster_reads_back_as_the_table(spark, sf001, scratch):
    staff = tables.staff(spark, sf001)
    csv_export.export_staff(staff, scratch)
    plain = [["" if value is None else str(value) for value in row]
             for row in staff.select(*STAFF_FORMAT.header).collect()]
    assert sorted(_written(spark, STAFF_FORMAT, scratch)) == sorted(plain)


def test_a_second_extract_replaces_the_first_and_no_other_file(spark, scratch):
    other = os.path.join(scratch, "notes.csv")
    with open(other, "w", encoding="utf-8") as file:
        file.write("kept")
    assert csv_export.current_extract(spark, STAFF_FORMAT, scratch) is None
    row = lambda number: spark.createDataFrame([(number, "Le\re", 'A "B", n\nn', "PCP", None, 1)], schemas.STAFF)
    for number in (1, 2):
        csv_export.export_staff(row(number), scratch)
        assert _written(spark, STAFF_FORMAT, scratch) == [["Le\re", 'A "B", n\nn', str(number), "PCP", "", "1"]]
    csv_export.data_lines(row(3), STAFF_FORMAT).write.text(os.path.join(scratch, "staff-broken-off"))
    assert _written(spark, STAFF_FORMAT, scratch)[0][2] == "2"
    csv_export.export_staff(row(3).limit(0), scratch)
    assert _written(spark, STAFF_FORMAT, scratch) == []
    with open(other, encoding="utf-8") as file:
        assert file.read() == "kept"


def test_export_formats(spark, scratch):
    df = spark.createDataFrame(
        [(1, 'Jo "J", Doe', dt.datetime(2024, 1, 2, 3, 4, 5), dt.date(2000, 1, 1), 45.0, 1, None,
          "Local ", 2, None, None),
         (2, "Ann, Lee", dt.datetime(2024, 1, 2, 3, 4, 5, 120), None, 48.01, 2, 3, None, 2, 3, 4)],
        schemas.CALLS)
    lines = sorted(r.line for r in csv_export.export_calls(df, os.path.join(scratch, "fmt")).collect())
    assert lines == ['1,"Jo ""J"", Doe",2000-01-01,2024-01-02T03:04:05,45.0,1,,Local ,2,,',
                     '2,"Ann, Lee",,2024-01-02T03:04:05.000120,48.01,2,3,,2,3,4']


def test_strict_roster_read(spark):
    header = ",".join(schemas.STAFF_HEADER)
    good = [("s.csv", dt.datetime(2024, 1, 1), 1, header),
            ("s.csv", dt.datetime(2024, 1, 1), 2, "Lee,Ann,19001,PCP, 3 ,1"),
            ("s.csv", dt.datetime(2024, 1, 1), 3, "Lee,Ann,19001,PCP,3,1")]
    lines = spark.createDataFrame(good, schemas.EXTRACT_LINES)
    strict = dict(integers=("moh_id", "station", "platoon"), allowed={"level": schemas.LEVELS})
    rows = strict_lines(lines, STAFF_FORMAT, **strict).collect()
    assert [tuple(r) for r in rows] == [(19001, "Lee", "Ann", "PCP", 3, 1)] * 2
    for bad in ["Lee,Ann,19001,EMR,3,1", "Lee,Ann,1900A,PCP,3,1", "Lee,Ann,19001,PCP,,1",
                "Lee,Ann,19001,PCP,3,B", "Lee,Ann,19001,PCP,3", "Lee,Ann,19001,PCP,3,1,,"]:
        lines = spark.createDataFrame(good + [("s.csv", dt.datetime(2024, 1, 1), 4, bad)],
                                      schemas.EXTRACT_LINES)
        with pytest.raises(Exception):
            strict_lines(lines, STAFF_FORMAT, **strict).collect()


def test_strict_read_refuses_the_landed_drops(spark, sf001):
    with pytest.raises(Exception):
        jobs.read_staff_strict(spark, sf001).collect()


def test_csv_fields(spark):
    # Made-up lines for the test, including quotes and empty fields.
    df = spark.createDataFrame([('a,"b, ""c""",,d',), ("x,",), ('"",y',), ('bad"q,z',)], "line string")
    out = df.select(csv_fields("line").alias("f"), is_well_formed("line").alias("ok")).collect()
    assert out[0].f == ["a", 'b, "c"', None, "d"] and out[0].ok
    assert out[1].f == ["x", None] and out[1].ok
    assert out[2].f == [None, "y"] and out[2].ok
    assert not out[3].ok
