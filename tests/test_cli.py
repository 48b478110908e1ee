"""The command-line launcher runs a job and reports rejected input."""

from __future__ import annotations

import glob
import os

from staylens.__main__ import main


def test_families_job_from_command_line(spark, make_log, tmp_path):
    make_log([(0, 1, 1, 30, continent, 12, 204) for continent in (1, 3, 3, 5, 5, 5, 6)]).write.parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    assert main(["families-job", str(tmp_path / "in"), out]) == 0
    with open(glob.glob(os.path.join(out, "part-*"))[0]) as fh:
        assert fh.read().splitlines() == ["5,12,204,3", "3,12,204,2", "1,12,204,1"]


def test_rejected_input_exits_with_status_two(spark, make_log, tmp_path):
    from pyspark.sql import functions as F

    make_log([(0, 4, 2, 30, 5, 12, 204)]).withColumn("hotel_market", F.lit(None).cast("int")).write.parquet(
        str(tmp_path / "in")
    )
    assert main(["families-job", str(tmp_path / "in"), str(tmp_path / "out")]) == 2
    assert not os.path.exists(str(tmp_path / "out"))


def test_export_and_daily_history_from_command_line(spark, make_log, tmp_path):
    import datetime as dt

    log = make_log([(0, 2, 0, 30, 5, 12, market) for market in (9, 8, 9, 8, 9)], date_time=dt.datetime(2014, 8, 1, 9))
    log.write.parquet(str(tmp_path / "in"))
    assert main(["export", str(tmp_path / "in"), str(tmp_path / "csv"), "--parallel"]) == 0
    lines = []
    for f in glob.glob(os.path.join(str(tmp_path / "csv"), "part-*")):
        with open(f) as fh:
            lines += [line for line in fh.read().splitlines() if line]
    assert len(lines) == 5
    assert main(["daily-history", str(tmp_path / "in"), str(tmp_path / "history"), "--days", "2014-08-01"]) == 0
    history = spark.read.parquet(str(tmp_path / "history")).orderBy("place").collect()
    assert [(r["hotel_market"], r["popularity"]) for r in history] == [(9, 3), (8, 2)]


def test_nested_locations_exit_with_status_two(spark, tmp_path):
    (tmp_path / "in").mkdir()
    out = str(tmp_path / "out")
    assert main(["refresh-publish", str(tmp_path / "in"), out, out + "/copy"]) == 2
