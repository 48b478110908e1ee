"""Every report with stated SQL equals that SQL run by DuckDB over the fixture tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from staylens.plans import deliveries, job_runs, journeys, learning, loading, reports, steps

TABLES = ["search_log", "search_log_text", "search_log_loose", "search_log_test"]

CASES = [
    (reports.couples_top_hotels, reports.COUPLES_TOP_HOTELS_SQL),
    (reports.booked_rooms_per_night, reports.BOOKED_ROOMS_PER_NIGHT_SQL),
    (reports.searches_before_first_booking, reports.SEARCHES_BEFORE_FIRST_BOOKING_SQL),
    (reports.domestic_top_country, reports.DOMESTIC_TOP_COUNTRY_SQL),
    (reports.families_unbooked_top10_hotels, reports.FAMILIES_UNBOOKED_TOP10_HOTELS_SQL),
    (reports.hotel_popularity_ranking, reports.HOTEL_POPULARITY_RANKING_SQL),
    (reports.country_popularity, reports.COUNTRY_POPULARITY_SQL),
    (reports.couples_hotel_counts, reports.COUPLES_HOTEL_COUNTS_SQL),
    (reports.domestic_bookings_by_country, reports.DOMESTIC_BOOKINGS_BY_COUNTRY_SQL),
    (reports.families_unbooked_hotel_counts, reports.FAMILIES_UNBOOKED_HOTEL_COUNTS_SQL),
    (reports.booked_unbooked_by_hotel, reports.BOOKED_UNBOOKED_BY_HOTEL_SQL),
    (reports.hotel_booking_rate, reports.HOTEL_BOOKING_RATE_SQL),
    (reports.hotel_segment_counts, reports.HOTEL_SEGMENT_COUNTS_SQL),
    (reports.domestic_share_by_country, reports.DOMESTIC_SHARE_BY_COUNTRY_SQL),
    (reports.couples_distinct_users_by_hotel, reports.COUPLES_DISTINCT_USERS_BY_HOTEL_SQL),
    (reports.couples_top_hotels_per_country, reports.COUPLES_TOP_HOTELS_PER_COUNTRY_SQL),
    (reports.domestic_top_country_per_continent, reports.DOMESTIC_TOP_COUNTRY_PER_CONTINENT_SQL),
    (reports.families_unbooked_top_hotels_per_continent, reports.FAMILIES_UNBOOKED_TOP_HOTELS_PER_CONTINENT_SQL),
    (reports.booked_top_hotels_per_user_country, reports.BOOKED_TOP_HOTELS_PER_USER_COUNTRY_SQL),
    (reports.monthly_couples_top_hotels, reports.MONTHLY_COUPLES_TOP_HOTELS_SQL),
    (reports.segment_top_hotels_one_pass, reports.SEGMENT_TOP_HOTELS_ONE_PASS_SQL),
    (reports.destination_booking_funnel, reports.DESTINATION_BOOKING_FUNNEL_SQL),
    (reports.hotel_cluster_popularity, reports.HOTEL_CLUSTER_POPULARITY_SQL),
    (journeys.hotels_searched_together, journeys.HOTELS_SEARCHED_TOGETHER_SQL),
    (journeys.user_search_sessions, journeys.USER_SEARCH_SESSIONS_SQL),
    (journeys.last_other_hotel_before_booking, journeys.LAST_OTHER_HOTEL_BEFORE_BOOKING_SQL),
    (journeys.bookings_after_return, journeys.BOOKINGS_AFTER_RETURN_SQL),
    (journeys.peak_rooms_in_use, journeys.PEAK_ROOMS_IN_USE_SQL),
    (journeys.monthly_user_retention, journeys.MONTHLY_USER_RETENTION_SQL),
    (reports.log_row_count, reports.LOG_ROW_COUNT_SQL),
    (reports.log_repeat_summary, reports.LOG_REPEAT_SUMMARY_SQL),
    (loading.working_columns_projection, loading.WORKING_COLUMNS_PROJECTION_SQL),
    (steps.filter_couples, steps.FILTER_COUPLES_SQL),
    (steps.filter_booked, steps.FILTER_BOOKED_SQL),
    (steps.filter_domestic, steps.FILTER_DOMESTIC_SQL),
    (steps.filter_unbooked, steps.FILTER_UNBOOKED_SQL),
    (steps.filter_with_children, steps.FILTER_WITH_CHILDREN_SQL),
    (steps.booked_flag, steps.BOOKED_FLAG_SQL),
    (steps.flatten_hotel_key, steps.FLATTEN_HOTEL_KEY_SQL),
    (steps.count_by_hotel, steps.COUNT_BY_HOTEL_SQL),
    (steps.popularity_by_hotel, steps.POPULARITY_BY_HOTEL_SQL),
    (steps.scan_parquet, steps.SCAN_PARQUET_SQL),
    (loading.strict_working_columns, loading.STRICT_WORKING_COLUMNS_SQL),
    (loading.lenient_working_columns, loading.LENIENT_WORKING_COLUMNS_SQL),
    (loading.working_columns_validation_report, loading.WORKING_COLUMNS_VALIDATION_REPORT_SQL),
    (loading.parquet_binary_as_text, loading.PARQUET_BINARY_AS_TEXT_SQL),
    (loading.typed_log_load_with_quarantine, loading.TYPED_LOG_LOAD_WITH_QUARANTINE_SQL),
    (learning.top_clusters_per_destination, reports.TOP_CLUSTERS_PER_DESTINATION_SQL),
    (learning.recommend_clusters_for_test_searches, learning.RECOMMEND_CLUSTERS_FOR_TEST_SEARCHES_SQL),
    (deliveries.write_result_csv_dir, reports.COUPLES_TOP_HOTELS_SQL),
    (deliveries.write_result_single_csv, deliveries.WRITE_RESULT_SINGLE_CSV_SQL),
    (deliveries.fan_out_result, reports.COUPLES_TOP_HOTELS_SQL),
    (deliveries.overwrite_previous_output, reports.COUPLES_TOP_HOTELS_SQL),
    (deliveries.publish_result_copy, reports.COUPLES_TOP_HOTELS_SQL),
    (job_runs.families_unbooked_top_hotels_job, reports.FAMILIES_UNBOOKED_TOP_HOTELS_SQL),
    (job_runs.families_unbooked_loose_job, job_runs.FAMILIES_UNBOOKED_LOOSE_TOP3_SQL),
    (job_runs.daily_couples_ranking_history, job_runs.DAILY_COUPLES_RANKING_HISTORY_SQL),
]

ORDERED = {reports.couples_top_hotels, reports.domestic_top_country, reports.families_unbooked_top10_hotels}


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 9)
        elif isinstance(v, list):
            v = tuple(v)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no fixture folder {path}")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("report,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_report_equals_sql(spark, folder, report, sql):
    path, con = folder
    got = [_norm(r) for r in report(spark, path).collect()]
    expected = [_norm(r) for r in con.execute(sql).fetchall()]
    if report in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_families_top10_starts_with_families_job(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    top10 = [tuple(r) for r in reports.families_unbooked_top10_hotels(spark, path).collect()]
    job = [tuple(r) for r in job_runs.families_unbooked_top_hotels_job(spark, path).collect()]
    assert top10[:3] == job


def test_country_counts_sum_to_row_count(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    total = reports.log_row_count(spark, path).first()["row_count"]
    by_country = reports.country_popularity(spark, path).groupBy().sum("popularity").first()[0]
    assert by_country == total
