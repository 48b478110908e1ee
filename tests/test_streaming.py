"""Streams over arriving files equal the batch answers, across stops and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.operators import segments as seg
from staylens.operators.records import accepted_rows
from staylens.schema import HOTEL_KEY, LOG_COLUMNS, TEXT_LOG_SCHEMA
from staylens.streaming import abandoned, counts, ingest, matches, sources
from staylens.streaming.kept import keep_rows, keep_rows_and_latest, kept_latest, kept_rows, read_reports


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def chunks(make_log):
    base = dt.datetime(2014, 3, 1, 12, 0, 0)
    parts = []
    for i in range(4):
        stamp = base + dt.timedelta(days=20 * i)
        rows = [((i + j) % 3 - 1, 2 if j % 2 else 1, j % 3, 50 + j % 2, 2, 50, 600 + (i * j) % 5) for j in range(30)]
        parts.append(make_log(rows, date_time=stamp))
    # A late chunk: 25 days behind the latest event already seen.
    parts.append(make_log([(0, 2, 1, 50, 2, 50, 777)] * 4, date_time=base + dt.timedelta(days=35)))
    return parts


def run_two_halves(spark, make_log, tmp_path, start):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = chunks(make_log)
    for lo, hi in ((0, 2), (2, len(parts))):
        for i in range(lo, hi):
            land(parts[i], landing, f"chunk-{i}")
        query = start(sources.arriving_log(spark, f"{landing}/*", max_files_per_trigger=1), out, str(tmp_path / "ck"))
        query.awaitTermination()
        assert query.exception() is None
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.unionByName(p)
    return out, whole


def test_couples_counts_stream(spark, make_log, tmp_path):
    out, whole = run_two_halves(spark, make_log, tmp_path, lambda ev, o, ck: counts.maintain_couples_hotel_counts(ev, o, ck))
    assert rows_of(spark.read.parquet(out)) == rows_of(seg.couples_hotel_counts(whole))


def test_domestic_counts_stream(spark, make_log, tmp_path):
    out, whole = run_two_halves(
        spark, make_log, tmp_path, lambda ev, o, ck: counts.maintain_domestic_country_counts(ev, o, ck)
    )
    assert rows_of(spark.read.parquet(out)) == rows_of(seg.domestic_bookings_by_country(whole))


def test_families_top_stream(spark, make_log, tmp_path):
    out, whole = run_two_halves(
        spark,
        make_log,
        tmp_path,
        lambda ev, o, ck: counts.maintain_families_unbooked_top_hotels(ev, o + "/counts", o + "/top", ck),
    )
    assert [tuple(r) for r in spark.read.parquet(out + "/top").orderBy("popularity", ascending=False).collect()] == [
        tuple(r) for r in seg.families_unbooked_top_hotels(whole).collect()
    ]


def test_daily_popularity_stream_counts_late_rows(spark, make_log, tmp_path):
    out, whole = run_two_halves(
        spark, make_log, tmp_path, lambda ev, o, ck: counts.maintain_daily_hotel_popularity(ev, o, ck)
    )
    # A last file arrives 55 days behind the latest event already seen.
    late = make_log([(0, 2, 1, 50, 2, 50, 321)] * 2, date_time=dt.datetime(2014, 3, 6, 8, 0, 0))
    land(late, str(tmp_path / "landing"), "chunk-late")
    events = sources.arriving_log(spark, str(tmp_path / "landing" / "*"), max_files_per_trigger=1)
    query = counts.maintain_daily_hotel_popularity(events, out, str(tmp_path / "ck"))
    query.awaitTermination()
    whole = whole.unionByName(late)
    expected = whole.groupBy(F.to_date("date_time").alias("day"), *HOTEL_KEY).count()
    assert rows_of(counts.current_daily_hotel_popularity(spark, out)) == rows_of(expected)


def test_final_days_are_reported_once_and_whole(spark, make_log, tmp_path):
    """Days end 30 days before the latest time; rows late by less still count, and later ones don't reopen a day."""

    def event(*time, hotel=204):
        return make_log([(0, 2, 0, 30, 5, 12, hotel)], date_time=dt.datetime(2014, *time))

    runs = [
        [event(3, 1, 0).union(event(3, 1, 23, 59, 59)), event(3, 30, 9)],
        [event(3, 1, 12).union(event(3, 2, 7)), event(3, 31, 23, 59, 59)],
        [event(4, 1, 0)],
        [event(3, 1, 5).union(event(3, 2, 8)), event(5, 20, 1)],
    ]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    reported = []
    for i, parts in enumerate(runs):
        for j, part in enumerate(parts):
            land(part, landing, f"chunk-{i}-{j}")
        events = sources.arriving_log(spark, f"{landing}/*", max_files_per_trigger=1)
        counts.report_final_days(events, out, str(tmp_path / "ck")).awaitTermination()
        rows = spark.read.schema(counts.DAILY_POPULARITY_SCHEMA).parquet(out).collect()
        reported.append(sorted((r.day.month, r.day.day, r.popularity) for r in rows))
    assert reported == [[], [], [(3, 1, 3)], [(3, 1, 3), (3, 2, 2), (3, 30, 1), (3, 31, 1), (4, 1, 1)]]


def write_text_csv(path, rows):
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(LOG_COLUMNS) + "\n")
        for r in rows:
            fh.write(",".join(r.get(c, "") for c in LOG_COLUMNS) + "\n")


# A made-up text log row for the test; some batches corrupt it on purpose.
GOOD = {
    "date_time": "2013-11-20 21:05:38",
    "is_booking": "0",
    "srch_adults_cnt": "4",
    "srch_children_cnt": "3",
    "user_location_country": "30",
    "hotel_continent": "5",
    "hotel_country": "12",
    "hotel_market": "204",
    "hotel_cluster": "1",
}


def test_text_ingest_is_exactly_once(spark, tmp_path):
    landing = tmp_path / "landing"
    batches = [
        [GOOD, {**GOOD, "hotel_market": "1e2"}, GOOD],
        [{**GOOD, "is_booking": ""}, {**GOOD, "srch_adults_cnt": "3"}],
        [{**GOOD, "hotel_cluster": '"multi\nline"'}, {**GOOD, "srch_ci": "2015-02-30"}],
    ]
    typed, quarantine, ck = str(tmp_path / "typed"), str(tmp_path / "q"), str(tmp_path / "ck")
    for i, rows in enumerate(batches):
        write_text_csv(str(landing / f"f{i}.csv"), rows)
        query = ingest.ingest_text_log(sources.arriving_text_log(spark, str(landing)), typed, quarantine, ck)
        query.awaitTermination()
        assert query.exception() is None
    # A restart with nothing new changes nothing.
    query = ingest.ingest_text_log(sources.arriving_text_log(spark, str(landing)), typed, quarantine, ck)
    query.awaitTermination()
    got = ingest.read_ingested(spark, typed)
    bad = ingest.read_ingested(spark, quarantine)
    assert got.count() + bad.count() == 7
    assert bad.count() == 2
    whole = spark.read.schema(TEXT_LOG_SCHEMA).option("header", True).option("multiLine", True).csv(str(landing))
    assert rows_of(got) == rows_of(accepted_rows(whole))


def test_families_top_is_republished_after_each_run(spark, make_log, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    parts = chunks(make_log)
    seen = None
    for i, part in enumerate(parts):
        land(part, landing, f"chunk-{i}")
        seen = part if seen is None else seen.unionByName(part)
        events = sources.arriving_log(spark, f"{landing}/*", max_files_per_trigger=1)
        query = counts.maintain_families_unbooked_top_hotels(events, out + "/counts", out + "/top", ck)
        query.awaitTermination()
        published = spark.read.parquet(out + "/top").orderBy(F.desc("popularity"), *HOTEL_KEY).collect()
        assert [tuple(r) for r in published] == [tuple(r) for r in seg.families_unbooked_top_hotels(seen).collect()]


def test_bookings_meet_their_searches_across_a_restart(spark, make_log, tmp_path):
    """A search two weeks, one exactly thirty days and one longer before a booking; the searches arrive last or twice."""
    noon = dt.datetime(2014, 5, 31, 12)

    def search(days, hotel=204):
        return make_log([(0, 2, 0, 30, 5, 12, hotel)], date_time=noon - dt.timedelta(days=days))

    booking = make_log([(1, 2, 0, 30, 5, 12, 204)], date_time=noon)
    arrivals = [search(31), search(30), booking, search(14).union(search(14)), search(2, hotel=7), search(-1)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for first, last in ((0, 3), (3, 6)):
        for i in range(first, last):
            land(arrivals[i], landing, f"chunk-{i}")
        events = sources.arriving_log(spark, f"{landing}/*", max_files_per_trigger=1)
        matches.maintain_booking_search_matches(events, out, str(tmp_path / "ck")).awaitTermination()
    found = spark.read.schema(matches.MATCH_SCHEMA).parquet(out).collect()
    assert sorted((r.booking_time - r.search_time).days for r in found) == [14, 14, 30]
    assert {r.hotel_market for r in found} == {204}


def test_abandoned_spells_are_reported_once_when_due(spark, make_log, tmp_path):
    """Searches exactly seven days apart are one spell, a second more splits them; late rows and a restart change nothing."""
    start = dt.datetime(2014, 3, 1, 8)

    def event(user, days, hotel=204, is_booking=0, seconds=0):
        time = start + dt.timedelta(days=days, seconds=seconds)
        return make_log([(is_booking, 2, 0, 30, 5, 12, hotel)], user_id=user, date_time=time)

    arrivals = [
        event(1, 0).union(event(2, 0)).union(event(3, 0)),
        event(1, 14, hotel=9).union(event(1, 14, hotel=7)).union(event(2, 7, seconds=1)),
        event(1, 7).union(event(3, 3, is_booking=1)),  # late: joins the first user's two searches, and ends in a booking
        event(4, 45),
        event(4, 51),
        event(4, 51, seconds=1),
    ]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    reported = []
    for first, last in ((0, 4), (4, 5), (5, 6)):
        for i in range(first, last):
            land(arrivals[i], landing, f"chunk-{i}")
        events = sources.arriving_log(spark, f"{landing}/*", max_files_per_trigger=1)
        abandoned.report_abandoned_searches(events, out, str(tmp_path / "ck")).awaitTermination()
        rows = spark.read.schema(abandoned.ABANDONED_SCHEMA).parquet(out).collect()
        reported.append(sorted((r.user_id, (r.first_search - start).days, (r.last_search - start).days, r.searches, r.hotel_market) for r in rows))
    early = [(2, 0, 0, 1, 204), (2, 7, 7, 1, 204)]
    assert reported == [early, early, [(1, 0, 14, 4, 7), *early]]


def test_rows_without_time_may_come_first_and_open_no_spell(spark, make_log, tmp_path):
    row = make_log([(0, 2, 0, 30, 5, 12, 204)])
    untimed = row.withColumn("date_time", F.lit(None).cast("timestamp_ntz"))
    later = row.withColumn("date_time", F.col("date_time") + F.expr("INTERVAL 60 DAYS"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i, arrival in enumerate([untimed, untimed.union(row).union(row), later]):
        land(arrival, landing, f"chunk-{i}")
        abandoned.report_abandoned_searches(sources.arriving_log(spark, f"{landing}/*"), out, str(tmp_path / "ck")).awaitTermination()
    assert [r.searches for r in read_reports(spark, out, abandoned.ABANDONED_SCHEMA).collect()] == [2]


def test_the_latest_time_is_noted_so_that_kept_rows_are_not_read_for_it(spark, make_log, tmp_path):
    checkpoint = str(tmp_path / "ck")
    rows = make_log([(0, 2, 0, 30, 5, 12, 204)]).select("date_time")
    later = rows.withColumn("date_time", F.col("date_time") + F.expr("INTERVAL 1 DAY"))

    def time(column):
        return spark.range(1).select(column).first()[0]

    # A table kept without a note is read; once there is a note, it counts whatever rows are given.
    keep_rows(rows, checkpoint, 0)
    assert time(kept_latest(rows, "date_time", checkpoint, 0)) == rows.first()[0]
    assert time(keep_rows_and_latest(later.union(rows), "date_time", checkpoint, 0)) == later.first()[0]
    assert time(kept_latest(rows, "date_time", checkpoint, 0)) == later.first()[0]
    assert kept_rows(spark, checkpoint, 0, rows.schema).count() == 2


@pytest.mark.parametrize("start", [matches.maintain_booking_search_matches, abandoned.report_abandoned_searches, counts.report_final_days, counts.maintain_daily_hotel_popularity])
def test_progress_takes_few_files_however_many_shuffle_partitions(spark, make_log, tmp_path, start):
    land(make_log([(0, 2, 0, 30, 5, 12, 204), (1, 2, 0, 30, 5, 12, 204)]), str(tmp_path / "landing"), "chunk")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start(sources.arriving_log(spark, str(tmp_path / "landing" / "*")), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sum(path.is_file() for path in (tmp_path / "ck").rglob("*")) < 40
