"""The daily couples history: per-day replacement and rerun safety."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.operators.segments import daily_couples_top_hotels
from staylens.plans.history import read_daily_couples_history, update_daily_couples_history


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_replaces_only_given_days(spark, make_log, tmp_path):
    days = [dt.datetime(2014, 8, d, 10, 0, 0) for d in (1, 2, 3)]
    log = None
    for i, t in enumerate(days):
        part = make_log([(0, 2, 0, 66, 2, 50, 600 + m) for m in range(i + 2)] * (i + 1), date_time=t)
        log = part if log is None else log.unionByName(part)
    path = str(tmp_path / "history")
    update_daily_couples_history(log, path)
    first = rows_of(read_daily_couples_history(spark, path))
    assert first == rows_of(daily_couples_top_hotels(log))

    # Late rows arrive for 2 August; only that day is recomputed.
    late = make_log([(0, 2, 0, 66, 2, 50, 999)] * 9, date_time=dt.datetime(2014, 8, 2, 23, 59, 59))
    grown = log.unionByName(late)
    update_daily_couples_history(grown, path, days=[dt.date(2014, 8, 2)])
    update_daily_couples_history(grown, path, days=[dt.date(2014, 8, 2)])
    after = read_daily_couples_history(spark, path)
    assert rows_of(after) == rows_of(daily_couples_top_hotels(grown))
    assert after.filter(F.col("day") == dt.date(2014, 8, 2)).orderBy("place").first()["hotel_market"] == 999
    assert after.groupBy("day", "place").count().filter("count > 1").count() == 0


def test_rerun_empties_a_day_without_couples_and_full_run_drops_vanished_days(spark, make_log, tmp_path):
    first = make_log([(0, 2, 0, 66, 2, 50, 600)] * 2, date_time=dt.datetime(2014, 8, 1, 9, 0, 0)).unionByName(
        make_log([(0, 2, 0, 66, 2, 50, 700)], date_time=dt.datetime(2014, 8, 2, 9, 0, 0))
    )
    path = str(tmp_path / "history")
    update_daily_couples_history(first, path)
    # On a second look, 2 August has no couples searches at all.
    corrected = first.withColumn(
        "srch_adults_cnt", F.when(F.to_date("date_time") == dt.date(2014, 8, 2), 1).otherwise(F.col("srch_adults_cnt"))
    )
    update_daily_couples_history(corrected, path, days=[dt.date(2014, 8, 2)])
    assert rows_of(read_daily_couples_history(spark, path)) == rows_of(daily_couples_top_hotels(corrected))
    only_first_day = first.filter(F.to_date("date_time") == dt.date(2014, 8, 1))
    update_daily_couples_history(only_first_day, path)
    assert rows_of(read_daily_couples_history(spark, path)) == rows_of(daily_couples_top_hotels(only_first_day))


def test_rerun_leaves_other_day_files_untouched(spark, make_log, tmp_path):
    import glob
    import os

    log = make_log([(0, 2, 0, 66, 2, 50, 600)], date_time=dt.datetime(2014, 8, 1, 9, 0, 0)).unionByName(
        make_log([(0, 2, 0, 66, 2, 50, 700)], date_time=dt.datetime(2014, 8, 2, 9, 0, 0))
    )
    path = str(tmp_path / "history")
    update_daily_couples_history(log, path)

    def files_of(day):
        return {(os.path.basename(f), os.path.getmtime(f)) for f in glob.glob(f"{path}/day={day}/*.parquet")}

    before = files_of("2014-08-01")
    update_daily_couples_history(log, path, days=[dt.date(2014, 8, 2)])
    assert before and files_of("2014-08-01") == before


def test_full_run_that_fails_while_writing_keeps_the_table(spark, make_log, tmp_path):
    days = [dt.datetime(2013, 3, d, 10, 0, 0) for d in (1, 2, 3)]
    log = make_log([(0, 2, 0, 8, 4, 9, 31)], date_time=days[0])
    for day in days[1:]:
        log = log.unionByName(make_log([(0, 2, 0, 8, 4, 9, 70)], date_time=day))
    path = str(tmp_path / "history")
    update_daily_couples_history(log, path)
    whole = rows_of(read_daily_couples_history(spark, path))
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    spark.conf.set("spark.sql.parquet.compression.codec", "lzo")  # its classes are absent, so every write task fails
    try:
        with pytest.raises(Exception):
            update_daily_couples_history(log, path)
    finally:
        spark.conf.set("spark.sql.parquet.compression.codec", codec)
    update_daily_couples_history(log, path, days=[days[2].date()])
    assert rows_of(read_daily_couples_history(spark, path)) == whole
