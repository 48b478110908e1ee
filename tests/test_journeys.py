"""Journeys of made-up users, among them a very active one, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import journeys, together
from staylens.operators.alike import destinations_with_alike_searchers
from staylens.operators.network import hotel_network_rank
from staylens.operators.stays import peak_rooms_in_use
from staylens.schema import HOTEL_KEY

START = dt.datetime(2013, 6, 1, 23, 50)


@pytest.fixture
def visits(spark):
    """Rows of ``(user, market, minutes after the start, booked)``, all in one country."""

    def build(rows):
        log = [(user, 6, 17, market, START + dt.timedelta(minutes=minutes), booked) for user, market, minutes, booked in rows]
        keys = ", ".join(f"{c} int" for c in HOTEL_KEY)
        return spark.createDataFrame(log, f"user_id int, {keys}, date_time timestamp_ntz, is_booking int").repartition(3)

    return build


def test_pairs_of_a_very_active_user_are_dealt_in_blocks(visits):
    log = visits([(1, market, 0, 0) for market in range(40)] + [(2, 3, 0, 0), (2, 7, 0, 1), (2, 7, 5, 0), (3, 9, 0, 0)])
    for size in (7, 128):
        pairs = {(r.one.hotel_market, r.other.hotel_market): r.common_users for r in together.common_users(log, size).collect()}
        assert len(pairs) == 40 * 39 // 2 and pairs.pop((3, 7)) == 2 and set(pairs.values()) == {1}
    best = together.hotels_searched_together(log, k=2).filter("hotel_market = 7").orderBy("place").collect()
    assert [(r.other_market, r.common_users) for r in best] == [(3, 2), (0, 1)]


def test_blocks_of_one_user_reach_several_tasks(spark, visits):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan = together.common_users(visits([(1, market, 0, 0) for market in range(60)]), 5)
        assert "hashpartitioning(user_id" in plan._jdf.queryExecution().toString() and plan.count() == 60 * 59 // 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sessions_run_past_midnight_and_end_after_a_pause(visits):
    log = visits([(1, 5, 0, 0), (1, 5, 0, 0), (1, 8, 30, 1), (1, 5, 60, 0), (1, 5, 91, 0), (2, 5, 61, 0)])
    found = [
        ((r.session_start - START).seconds // 60, (r.session_end - START).seconds // 60, r.events, r.hotels, r.bookings)
        for r in journeys.user_search_sessions(log).orderBy("user_id", "session_start").collect()
    ]
    assert found == [(0, 60, 4, 2, 1), (91, 91, 1, 1, 0), (61, 61, 1, 1, 0)]


def test_the_last_other_hotel_may_lie_days_back(visits):
    day = 24 * 60
    log = visits(
        [(1, 4, 0, 0), (1, 2, 0, 0), (1, 9, day, 0), (1, 9, 5 * day, 0), (1, 9, 9 * day, 1), (1, 9, 9 * day, 1), (1, 2, 9 * day, 1), (2, 9, 0, 1)]
    )
    found = {(r.user_id, r.hotel_market): r for r in journeys.last_other_hotel_before_booking(log).collect()}
    assert (found[1, 9].other_market, found[1, 9].other_time, found[1, 9].bookings) == (2, START, 2)
    assert (found[1, 2].other_market, found[1, 2].other_time) == (9, START + dt.timedelta(days=5))
    assert found[2, 9].other_market is None and found[2, 9].other_time is None


def test_another_hotel_is_found_behind_days_of_one_hotel_and_ties(visits):
    day = 24 * 60
    log = visits(
        # Two hotels at one time, then days of one of them only.
        [(1, 5, 0, 0), (1, 3, 0, 0), (1, 5, day, 0), (1, 5, day + 1, 1), (1, 5, 2 * day, 0), (1, 5, 2 * day, 0), (1, 5, 3 * day, 1), (1, 3, 3 * day, 1)]
        # The other hotel lies earlier on the same day.
        + [(2, 4, 20, 0), (2, 6, 21, 0), (2, 6, 22, 0), (2, 6, 23, 1)]
    )
    found = {
        (r.user_id, r.hotel_market, (r.booking_time - START) // dt.timedelta(minutes=1)): (r.other_market, (r.other_time - START) // dt.timedelta(minutes=1))
        for r in journeys.last_other_hotel_before_booking(log).collect()
    }
    assert found == {(1, 5, day + 1): (3, 0), (1, 5, 3 * day): (3, 0), (1, 3, 3 * day): (5, 2 * day), (2, 6, 23): (4, 20)}


def test_bookings_without_user_or_time_are_left_out(visits):
    log = visits([(1, 4, 0, 0), (1, None, 1, 1), (1, 4, 2, 1), (None, 4, 0, 0), (None, 9, 1, 1)])
    log = log.unionByName(log.filter("hotel_market = 4 AND is_booking = 1").withColumn("date_time", F.lit(None).cast("timestamp_ntz")))
    found = {r.hotel_market: r for r in journeys.last_other_hotel_before_booking(log).collect()}
    assert set(found) == {None, 4} and found[4].bookings == 1
    assert found[None].other_market == 4 and found[4].other_country == 17 and found[4].other_market is None


def test_the_log_is_read_and_shuffled_once_to_find_last_other_hotels(spark, visits, tmp_path):
    visits([(user, market, 60 * market, market % 2) for user in range(5) for market in range(30)]).write.parquet(str(tmp_path / "log"))
    found = journeys.last_other_hotel_before_booking(spark.read.parquet(str(tmp_path / "log")))
    assert len(found.collect()) == 75
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_only_users_who_left_and_came_back_count_as_returned(visits):
    log = visits([(1, 9, 0, 0), (1, 4, 1, 0), (1, 9, 2, 1), (2, 4, 0, 0), (2, 9, 1, 0), (2, 9, 2, 1), (3, 9, 0, 0), (3, 4, 0, 0), (3, 9, 1, 1)])
    (row,) = journeys.bookings_after_return(log).collect()
    assert (row.hotel_market, row.bookings, row.after_return, row.share) == (9, 3, 1, 1 / 3)


def test_a_stay_of_many_years_counts_every_night(make_log):
    first, last = dt.date(2013, 1, 1), dt.date(2093, 1, 1)
    log = make_log([(1, 2, 0, 8, 4, 9, 31)], srch_ci=first, srch_co=last)
    log = log.unionByName(make_log([(1, 2, 0, 8, 4, 9, 31)], srch_ci=dt.date(2020, 5, 1), srch_co=dt.date(2020, 5, 4)))
    log = log.unionByName(make_log([(1, 2, 0, 8, 4, 9, 31)], srch_ci=dt.date(2020, 5, 4), srch_co=dt.date(2020, 5, 6)))
    (row,) = peak_rooms_in_use(log).collect()
    assert (row.peak_rooms, row.first_night, row.peak_nights) == (4, dt.date(2020, 5, 1), 5)
    (quiet,) = peak_rooms_in_use(log.filter(F.col("srch_co") == last)).collect()
    assert (quiet.peak_rooms, quiet.first_night, quiet.peak_nights) == (2, first, (last - first).days)


def test_alike_destinations_equal_comparing_all_pairs(spark):
    """Groups of near-equal destinations, one searched by everybody, some by one user only, and rows without a user."""
    random.seed(4)
    searchers = {}
    for group in range(12):
        core = random.sample(range(400), 20)
        for i in range(5):
            searchers[group * 10 + i] = {*core[: 20 - i], *random.sample(range(400), 2 * i)}
    searchers |= {500: set(range(400)), 501: set(range(390)), 600: {1}, 601: {1}}
    rows = [(d, u) for d, users in searchers.items() for u in users] + [(600, 1), (600, None), (None, 1)]
    log = spark.createDataFrame(rows, "srch_destination_id int, user_id int").repartition(3)
    wanted = {}
    for a, b in combinations(sorted(d for d, users in searchers.items() if len(users) > 1), 2):
        similarity = len(searchers[a] & searchers[b]) / len(searchers[a] | searchers[b])
        if similarity >= 0.5:
            wanted[a, b] = similarity
    found = {(r.destination_a, r.destination_b): r.similarity for r in destinations_with_alike_searchers(log).collect()}
    assert len(found) >= 0.9 * len(wanted) > 50 and found.items() <= wanted.items()
    assert destinations_with_alike_searchers(log.limit(0)).count() == 0


def test_network_rank_equals_the_solved_walk(visits):
    random.seed(5)
    pairs = {(user, random.choice([0, 0, 1, 2, 3, 4, 5])) for user in range(30)} | {(99, m) for m in range(6)} | {(100, 8)}
    log = visits([(user, market, 0, 0) for user, market in [*pairs, (99, 3), (99, 3)]])
    markets, users = sorted({m for _, m in pairs}), sorted({u for u, _ in pairs})
    met = np.array([[(u, m) in pairs for m in markets] for u in users], float)
    step = (met / met.sum(0)).T @ (met / met.sum(1, keepdims=True))
    n = len(markets)
    solved = np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))
    found = {r.hotel_market: r.score for r in hotel_network_rank(log).collect()}
    assert [found[m] for m in markets] == pytest.approx(solved, rel=1e-7) and sum(found.values()) == pytest.approx(1)
    assert hotel_network_rank(log.limit(0)).count() == 0


def test_last_other_hotels_are_found_in_tasks_that_follow_the_size_of_the_log(spark, make_log):
    log = make_log([(1, 2, 0, 50, 2, 50, 600 + i) for i in range(40)])
    assert journeys.last_other_hotel_before_booking(log).rdd.getNumPartitions() == 8 * log.rdd.getNumPartitions() > 8


def test_first_looks_are_found_in_tasks_that_follow_the_size_of_the_log(spark, make_log, capsys):
    log = make_log([(1, 2, 0, 50, 2, 50, 600 + i) for i in range(40)])
    journeys.bookings_after_return(log).explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert f"hashpartitioning(user_id, hotel_continent, hotel_country, hotel_market, {8 * log.rdd.getNumPartitions()})" in plan
