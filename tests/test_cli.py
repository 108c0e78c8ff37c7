"""The command line lists the reports and runs one."""

import os

from crewscore.__main__ import main, reports


def test_list_names_every_report(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "trauma_score" in listed and "load_all" not in listed
    assert sorted(listed) == sorted(reports())


def test_runs_a_report_to_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "share")
    assert main(["station_share", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
