"""Occupancy, the way to a first booking, recovered lines and joins on hot keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylens.operators.joins import spread_left_join
from staylens.operators.records import recovered_lines
from staylens.operators.stays import booked_rooms_per_night, searches_before_first_booking
from staylens.schema import LOG_COLUMNS, TEXT_LOG_SCHEMA


def test_nights_of_overlapping_bookings(make_log):
    log = make_log([(1, 2, 0, 8, 4, 9, 31), (0, 2, 0, 8, 4, 9, 31)], srch_ci=dt.date(2013, 4, 1), srch_co=dt.date(2013, 4, 3))
    log = log.unionByName(make_log([(1, 2, 0, 8, 4, 9, 31)], srch_ci=dt.date(2013, 4, 2), srch_co=dt.date(2013, 4, 3)))
    log = log.unionByName(make_log([(1, 2, 0, 8, 4, 9, 31)], srch_ci=dt.date(2013, 4, 5), srch_co=dt.date(2013, 4, 5)))
    found = [(r["night"].day, r["bookings"], r["rooms"]) for r in booked_rooms_per_night(log).orderBy("night").collect()]
    assert found == [(1, 1, 2), (2, 2, 4)]


def test_only_searches_before_the_first_booking_count(make_log):
    times = [dt.datetime(2013, 3, 1, hour) for hour in range(5)]
    log = make_log([(0, 2, 0, 8, 6, 17, 5)])
    for booked, time in zip((0, 0, 1, 0, 1), times):
        log = log.unionByName(make_log([(booked, 2, 0, 8, 4, 9, 31)], date_time=time))
    (row,) = searches_before_first_booking(log).collect()
    assert (row["hotel_market"], row["first_event"], row["first_booking"], row["searches_before"]) == (31, times[0], times[2], 2)


def test_swallowed_lines_become_rows(spark):
    """Made-up broken rows: the last field holds a whole line, an empty one and a short one."""
    line = ",".join(str(i) for i in range(30))
    texts = ["7", None, "", f"8\r\n{line}\n\n5,,6"]
    log = spark.createDataFrame([(*["x"] * 23, t) for t in texts], TEXT_LOG_SCHEMA)
    found = recovered_lines(log)
    own = [r["hotel_cluster"] for r in found.filter("not recovered").collect()]
    assert sorted(own, key=repr) == sorted(["7", None, "", "8"], key=repr)
    more = sorted(tuple(r)[:24] for r in found.filter("recovered").collect())
    assert more == [tuple(str(i) for i in range(24)), ("5", None, "6", *[None] * 21)]
    assert found.columns == [*LOG_COLUMNS, "recovered"]


def test_a_hot_key_is_dealt_over_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        many = spark.range(3000).withColumn("k", F.when(F.col("id") % 3 < 2, 0).otherwise(F.col("id")))
        one = spark.range(0, 2000, 2).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
        rows = spread_left_join(many, one, ["k"]).withColumn("task", F.spark_partition_id()).collect()
        assert len(rows) == 3000
        assert all(r["v"] == (r["k"] * 10 if r["k"] % 2 == 0 and r["k"] < 2000 else None) for r in rows)
        assert len({r["task"] for r in rows if r["k"] == 0}) > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
