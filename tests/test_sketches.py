"""Heavy-hitter and distinct-count estimates against brute force on built logs."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import duckdb
import pytest

from staylens.functions import predicates as P
from staylens.operators import activity
from staylens.operators.sketches import approx_distinct_by, approx_top_k, heavy_hitters
from staylens.plans import sketches
from staylens.schema import HOTEL_KEY


def skewed_rows(n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        r = rnd.random()
        if r < 0.33:  # one hot hotel holds a third of the rows
            market = 1
        elif r < 0.45:
            market = 2
        else:
            market = rnd.randint(3, 3000)
        rows.append((rnd.choice([0, 1]), 2, 0, 66, 2, 50 + market % 3, market))
    return rows


@pytest.mark.parametrize("rows_per_merge", [1, 97, 1 << 18])
def test_heavy_hitter_error_bound(make_log, rows_per_merge):
    rows = skewed_rows(6000)
    exact = Counter((r[4], r[5], r[6]) for r in rows)
    capacity = 50
    log = make_log(rows, partitions=6)
    est = {tuple(r[:3]): r[3] for r in heavy_hitters(log, HOTEL_KEY, capacity, rows_per_merge).collect()}
    bound = len(rows) / (capacity + 1)
    for key, count in exact.items():
        got = est.get(key, 0)
        assert count - bound <= got <= count
    assert est[(2, 51, 1)] >= exact[(2, 51, 1)] - bound


def test_approx_top_k_finds_the_clear_leaders(make_log):
    rows = skewed_rows(4000, seed=3)
    exact = Counter((r[4], r[5], r[6]) for r in rows)
    got = approx_top_k(make_log(rows, partitions=4), HOTEL_KEY, 2, where=P.couples(), capacity=100).collect()
    assert [tuple(r[:3]) for r in got] == [k for k, _ in exact.most_common(2)]
    for r in got:
        assert abs(r["popularity"] - exact[tuple(r[:3])]) <= len(rows) / 101


def test_approx_top_k_on_empty_input(make_log):
    log = make_log([(0, 1, 0, 66, 2, 50, 1)])
    assert approx_top_k(log, HOTEL_KEY, 3, where=P.couples()).collect() == []


def test_distinct_users_close_to_exact(make_log, spark):
    rnd = random.Random(11)
    rows = []
    for market in range(1, 6):
        for _ in range(400 * market):
            rows.append((rnd.randint(1, 300 * market), market))
    df = spark.createDataFrame(rows, "user_id int, hotel_market int")
    est = {r["hotel_market"]: r["users"] for r in approx_distinct_by(df, ["hotel_market"], "user_id", "users").collect()}
    exact = {m: len({u for u, mm in rows if mm == m}) for m in range(1, 6)}
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_fixture_estimates_meet_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW search_log AS SELECT * FROM '{path}/search_log.parquet'")
    n = con.execute("SELECT COUNT(*) FROM search_log WHERE srch_adults_cnt = 2").fetchone()[0]
    exact = dict(
        ((a, b, c), k)
        for a, b, c, k in con.execute(
            "SELECT hotel_continent, hotel_country, hotel_market, COUNT(*) FROM search_log "
            "WHERE srch_adults_cnt = 2 GROUP BY ALL"
        ).fetchall()
    )
    c3 = sorted(exact.values(), reverse=True)[2]
    got = sketches.approx_couples_top_hotels(spark, path).collect()
    assert len({tuple(r[:3]) for r in got}) == 3
    for r in got:
        key = tuple(r[:3])
        assert abs(r["popularity"] - exact[key]) <= 0.001 * n
        assert exact[key] >= c3 - 0.002 * n
    must = {k for k, v in exact.items() if v > c3 + 0.002 * n}
    assert must <= {tuple(r[:3]) for r in got}
    users = {tuple(r[:3]): r["users"] for r in sketches.approx_distinct_users_by_hotel(spark, path).collect()}
    truth = dict(
        ((a, b, c), k)
        for a, b, c, k in con.execute(
            "SELECT hotel_continent, hotel_country, hotel_market, COUNT(DISTINCT user_id) FROM search_log GROUP BY ALL"
        ).fetchall()
    )
    assert set(users) == set(truth)
    within = sum(1 for k, v in truth.items() if abs(users[k] - v) <= 0.05 * v)
    assert within >= 0.95 * len(truth)
    assert min(users.values()) >= 1


def test_stay_profile_medians_within_rank_error(spark, data_root):
    from staylens.plans import reports

    path = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    rows = con.execute(
        f"""
        SELECT hotel_continent, hotel_country, hotel_market,
               date_diff('day', srch_ci, srch_co), date_diff('day', CAST(date_time AS DATE), srch_ci)
        FROM '{path}/search_log.parquet'
        WHERE srch_ci IS NOT NULL AND srch_co IS NOT NULL AND srch_co >= srch_ci
        """
    ).fetchall()
    values = {}
    for a, b, c, stay, ahead in rows:
        values.setdefault((a, b, c), ([], []))
        values[(a, b, c)][0].append(stay)
        values[(a, b, c)][1].append(ahead)

    def within_rank_error(sample, v, accuracy=10000):
        n = len(sample)
        slack = n / accuracy + 1
        below = sum(1 for x in sample if x < v)
        at_most = sum(1 for x in sample if x <= v)
        return below <= 0.5 * n + slack and at_most >= 0.5 * n - slack

    got = {tuple(r[:3]): tuple(r[3:]) for r in reports.hotel_stay_profile(spark, path).collect()}
    assert set(got) == set(values)
    for key, (n, stay, ahead) in got.items():
        stays, aheads = values[key]
        assert n == len(stays)
        assert within_rank_error(stays, stay)
        assert within_rank_error(aheads, ahead)


def test_users_of_any_range_of_days_are_close(spark, data_root):
    """Ranges of all lengths, also those that begin before the log, against exact distinct counts."""
    folder = os.path.join(data_root, "sf0.01")
    found = {(r.last_day, r.days): r.users for r in sketches.active_users_any_days(spark, folder).collect()}
    exact = duckdb.sql(f"""
        WITH seen AS (SELECT DISTINCT CAST(date_time AS DATE) AS day, user_id FROM '{folder}/search_log.parquet'),
        ranges AS (SELECT DISTINCT day AS last_day, unnest([1, 7, 30, 365]) AS days FROM seen)
        SELECT last_day, days, COUNT(DISTINCT user_id) FROM ranges JOIN seen ON day <= last_day AND day > last_day - days GROUP BY ALL
    """).fetchall()
    assert set(found) == {(day, days) for day, days, _ in exact}
    close = [abs(found[day, days] - users) <= 0.05 * users for day, days, users in exact]
    assert sum(close) >= 0.95 * len(close) and min(found.values()) >= 1


def test_days_without_searches_count_in_a_range(spark, make_log, tmp_path):
    log = make_log([(0, 2, 0, 30, 5, 12, 204)], date_time=dt.datetime(2014, 1, 1, 9), user_id=1)
    log = log.union(make_log([(0, 2, 0, 30, 5, 12, 204)], date_time=dt.datetime(2014, 1, 6, 9), user_id=2))
    activity.store_daily_users(log, str(tmp_path / "days"))
    found = activity.active_users(spark, str(tmp_path / "days"), (1, 5, 6)).collect()
    assert sorted((r.last_day.day, r.days, r.users) for r in found) == [(1, 1, 1), (1, 5, 1), (1, 6, 1), (6, 1, 1), (6, 5, 1), (6, 6, 2)]
    activity.store_daily_users(log.limit(0), str(tmp_path / "none"))
    assert activity.active_users(spark, str(tmp_path / "none")).collect() == []
