"""Popularity reports over the typed search log of a data folder.

Each report is a function of ``(spark, data_dir)`` that reads the
``search_log`` table of ``data_dir`` and returns a lazy DataFrame.  Beside each
report whose result can be stated in SQL sits that SQL, written for any engine
that sees the tables as views named after them; the tests run it on DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import segments as seg
from staylens.operators import stays
from staylens.sources.tables import read_table

LOG = "search_log"

_HOTEL = "hotel_continent, hotel_country, hotel_market"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def _top_hotels_sql(where: str, k: int) -> str:
    return f"""
SELECT {_HOTEL}, COUNT(*) AS popularity
FROM search_log
WHERE {where}
GROUP BY {_HOTEL}
ORDER BY popularity DESC, {_HOTEL}
LIMIT {k}
"""


COUPLES_TOP_HOTELS_SQL = _top_hotels_sql("srch_adults_cnt = 2", 3)


def couples_top_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three hotels with the most searches by couples, booked or not."""
    return seg.couples_top_hotels(_log(spark, data_dir))


DOMESTIC_TOP_COUNTRY_SQL = """
SELECT hotel_country, COUNT(*) AS popularity
FROM search_log
WHERE is_booking = 1 AND user_location_country = hotel_country
GROUP BY hotel_country
ORDER BY popularity DESC, hotel_country
LIMIT 1
"""


def domestic_top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel country with the most bookings made from within that country."""
    return seg.domestic_top_country(_log(spark, data_dir))


FAMILIES_UNBOOKED_TOP10_HOTELS_SQL = _top_hotels_sql("is_booking <> 1 AND srch_children_cnt > 0", 10)


FAMILIES_UNBOOKED_TOP_HOTELS_SQL = _top_hotels_sql("is_booking <> 1 AND srch_children_cnt > 0", 3)


def families_unbooked_top10_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hotels with the most unbooked searches by parties with children."""
    return seg.families_unbooked_top_hotels(_log(spark, data_dir), k=10)


HOTEL_POPULARITY_RANKING_SQL = f"""
SELECT {_HOTEL}, COUNT(*) AS popularity,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {_HOTEL}) AS INTEGER) AS rank
FROM search_log
GROUP BY {_HOTEL}
"""


def hotel_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel with its event count and its place in the overall ranking."""
    return seg.hotel_popularity_ranking(_log(spark, data_dir))


COUNTRY_POPULARITY_SQL = """
SELECT hotel_country, COUNT(*) AS popularity FROM search_log GROUP BY hotel_country
"""


def country_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search events per hotel country."""
    return seg.country_popularity(_log(spark, data_dir))


COUPLES_HOTEL_COUNTS_SQL = f"""
SELECT {_HOTEL}, COUNT(*) AS popularity FROM search_log
WHERE srch_adults_cnt = 2 GROUP BY {_HOTEL}
"""


def couples_hotel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches by couples per hotel, for every hotel with any."""
    return seg.couples_hotel_counts(_log(spark, data_dir))


DOMESTIC_BOOKINGS_BY_COUNTRY_SQL = """
SELECT hotel_country, COUNT(*) AS popularity FROM search_log
WHERE is_booking = 1 AND user_location_country = hotel_country GROUP BY hotel_country
"""


def domestic_bookings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings from within the hotel's own country, per hotel country with any."""
    return seg.domestic_bookings_by_country(_log(spark, data_dir))


FAMILIES_UNBOOKED_HOTEL_COUNTS_SQL = f"""
SELECT {_HOTEL}, COUNT(*) AS popularity FROM search_log
WHERE is_booking <> 1 AND srch_children_cnt > 0 GROUP BY {_HOTEL}
"""


def families_unbooked_hotel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbooked searches by parties with children, per hotel with any."""
    return seg.families_unbooked_hotel_counts(_log(spark, data_dir))


BOOKED_UNBOOKED_BY_HOTEL_SQL = f"""
SELECT {_HOTEL},
       COUNT(*) FILTER (WHERE is_booking = 1) AS booked,
       COUNT(*) FILTER (WHERE is_booking IS DISTINCT FROM 1) AS unbooked,
       COUNT(*) AS total
FROM search_log GROUP BY {_HOTEL}
"""


def booked_unbooked_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: bookings, other events and all events."""
    return seg.booked_unbooked_by_hotel(_log(spark, data_dir))


HOTEL_BOOKING_RATE_SQL = f"""
SELECT {_HOTEL}, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE is_booking = 1) AS bookings,
       CAST(COUNT(*) FILTER (WHERE is_booking = 1) AS DOUBLE) / COUNT(*) AS booking_rate
FROM search_log GROUP BY {_HOTEL}
"""


def hotel_booking_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: events, bookings and the share of events that are bookings."""
    return seg.hotel_booking_rate(_log(spark, data_dir))


HOTEL_SEGMENT_COUNTS_SQL = f"""
SELECT {_HOTEL}, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE srch_adults_cnt = 2) AS couples,
       COUNT(*) FILTER (WHERE is_booking <> 1 AND srch_children_cnt > 0) AS families_unbooked,
       COUNT(*) FILTER (WHERE is_booking = 1) AS bookings,
       COUNT(*) FILTER (WHERE is_booking = 1 AND user_location_country = hotel_country) AS domestic_bookings
FROM search_log GROUP BY {_HOTEL}
"""


def hotel_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hotel with the counts of every ranking segment."""
    return seg.hotel_segment_counts(_log(spark, data_dir))


DOMESTIC_SHARE_BY_COUNTRY_SQL = """
SELECT hotel_country, COUNT(*) AS bookings,
       COUNT(*) FILTER (WHERE user_location_country = hotel_country) AS domestic_bookings,
       CAST(COUNT(*) FILTER (WHERE user_location_country = hotel_country) AS DOUBLE) / COUNT(*) AS domestic_share
FROM search_log WHERE is_booking = 1 GROUP BY hotel_country
"""


def domestic_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel country: bookings, domestic bookings and their share."""
    return seg.domestic_share_by_country(_log(spark, data_dir))


COUPLES_DISTINCT_USERS_BY_HOTEL_SQL = f"""
SELECT {_HOTEL}, COUNT(DISTINCT user_id) AS users, COUNT(*) AS events
FROM search_log WHERE srch_adults_cnt = 2 GROUP BY {_HOTEL}
"""


def couples_distinct_users_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, distinct users and events among couples' searches."""
    return seg.couples_distinct_users_by_hotel(_log(spark, data_dir))


COUPLES_TOP_HOTELS_PER_COUNTRY_SQL = """
SELECT hotel_country, CAST(place AS INTEGER) AS place, hotel_continent, hotel_market, popularity FROM (
  SELECT hotel_country, hotel_continent, hotel_market, COUNT(*) AS popularity,
         ROW_NUMBER() OVER (PARTITION BY hotel_country
                            ORDER BY COUNT(*) DESC, hotel_continent, hotel_market) AS place
  FROM search_log WHERE srch_adults_cnt = 2
  GROUP BY hotel_continent, hotel_country, hotel_market)
WHERE place <= 3
"""


def couples_top_hotels_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hotel country, its three hotels most searched by couples."""
    return seg.couples_top_hotels_per_country(_log(spark, data_dir))


DOMESTIC_TOP_COUNTRY_PER_CONTINENT_SQL = """
SELECT hotel_continent, hotel_country, popularity FROM (
  SELECT hotel_continent, hotel_country, COUNT(*) AS popularity,
         ROW_NUMBER() OVER (PARTITION BY hotel_continent ORDER BY COUNT(*) DESC, hotel_country) AS place
  FROM search_log WHERE is_booking = 1 AND user_location_country = hotel_country
  GROUP BY hotel_continent, hotel_country)
WHERE place = 1
"""


def domestic_top_country_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hotel continent, the country with the most domestic bookings."""
    return seg.domestic_top_country_per_continent(_log(spark, data_dir))


FAMILIES_UNBOOKED_TOP_HOTELS_PER_CONTINENT_SQL = """
SELECT hotel_continent, CAST(place AS INTEGER) AS place, hotel_country, hotel_market, popularity FROM (
  SELECT hotel_continent, hotel_country, hotel_market, COUNT(*) AS popularity,
         ROW_NUMBER() OVER (PARTITION BY hotel_continent
                            ORDER BY COUNT(*) DESC, hotel_country, hotel_market) AS place
  FROM search_log WHERE is_booking <> 1 AND srch_children_cnt > 0
  GROUP BY hotel_continent, hotel_country, hotel_market)
WHERE place <= 3
"""


def families_unbooked_top_hotels_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hotel continent, its three hotels with most unbooked family searches."""
    return seg.families_unbooked_top_hotels_per_continent(_log(spark, data_dir))


BOOKED_TOP_HOTELS_PER_USER_COUNTRY_SQL = f"""
SELECT user_location_country, CAST(place AS INTEGER) AS place, {_HOTEL}, popularity FROM (
  SELECT user_location_country, {_HOTEL}, COUNT(*) AS popularity,
         ROW_NUMBER() OVER (PARTITION BY user_location_country ORDER BY COUNT(*) DESC, {_HOTEL}) AS place
  FROM search_log WHERE is_booking = 1
  GROUP BY user_location_country, {_HOTEL})
WHERE place <= 3
"""


def booked_top_hotels_per_user_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country users search from, the three hotels they book most."""
    return seg.booked_top_hotels_per_user_country(_log(spark, data_dir))


MONTHLY_COUPLES_TOP_HOTELS_SQL = f"""
SELECT month, CAST(place AS INTEGER) AS place, {_HOTEL}, popularity FROM (
  SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, {_HOTEL}, COUNT(*) AS popularity,
         ROW_NUMBER() OVER (PARTITION BY CAST(date_trunc('month', date_time) AS DATE)
                            ORDER BY COUNT(*) DESC, {_HOTEL}) AS place
  FROM search_log WHERE srch_adults_cnt = 2
  GROUP BY CAST(date_trunc('month', date_time) AS DATE), {_HOTEL})
WHERE place <= 3
"""


def monthly_couples_top_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each calendar month of search time, the three hotels most searched by couples."""
    return seg.monthly_couples_top_hotels(_log(spark, data_dir))


def hotel_key_nested_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The couples top three with the hotel key nested in one record."""
    return seg.hotel_key_nested_ranking(_log(spark, data_dir))


SEGMENT_TOP_HOTELS_ONE_PASS_SQL = f"""
SELECT 'couples' AS segment, CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, {_HOTEL}) AS INTEGER) AS place,
       {_HOTEL}, popularity
FROM ({COUPLES_TOP_HOTELS_SQL})
UNION ALL
SELECT 'domestic', 1, CAST(NULL AS INTEGER), hotel_country, CAST(NULL AS INTEGER), popularity
FROM ({DOMESTIC_TOP_COUNTRY_SQL})
UNION ALL
SELECT 'families_unbooked', CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, {_HOTEL}) AS INTEGER),
       {_HOTEL}, popularity
FROM ({FAMILIES_UNBOOKED_TOP_HOTELS_SQL})
"""


def segment_top_hotels_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """The couples, domestic and families rankings together from one read of the log."""
    return seg.segment_top_hotels_one_pass(_log(spark, data_dir))


TOP_CLUSTERS_PER_DESTINATION_SQL = """
SELECT srch_destination_id, CAST(place AS INTEGER) AS place, hotel_cluster, events FROM (
  SELECT srch_destination_id, hotel_cluster, COUNT(*) AS events,
         ROW_NUMBER() OVER (PARTITION BY srch_destination_id ORDER BY COUNT(*) DESC, hotel_cluster) AS place
  FROM search_log GROUP BY srch_destination_id, hotel_cluster)
WHERE place <= 5
"""

LOG_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM search_log"


def log_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the search log, repeats included."""
    from staylens.operators.repeats import row_count

    return row_count(_log(spark, data_dir))


LOG_REPEAT_SUMMARY_SQL = """
SELECT total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows
FROM (SELECT (SELECT COUNT(*) FROM search_log) AS total_rows,
             (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM search_log)) AS distinct_rows)
"""


def log_repeat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of the log are exact repeats of another row."""
    from staylens.operators.repeats import repeat_summary

    return repeat_summary(_log(spark, data_dir))


DESTINATION_BOOKING_FUNNEL_SQL = """
SELECT srch_destination_id, COUNT(*) AS searches,
       COUNT(*) FILTER (WHERE is_booking = 1) AS bookings,
       CAST(COUNT(*) FILTER (WHERE is_booking = 1) AS DOUBLE) / COUNT(*) AS booking_rate
FROM search_log GROUP BY srch_destination_id
"""


def destination_booking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: searches, bookings and conversion, e.g. for cold-start suggestions."""
    return seg.destination_booking_funnel(_log(spark, data_dir))


HOTEL_CLUSTER_POPULARITY_SQL = """
SELECT hotel_cluster, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE is_booking = 1) AS bookings,
       CAST(COUNT(*) FILTER (WHERE is_booking = 1) AS DOUBLE) / COUNT(*) AS booking_rate
FROM search_log GROUP BY hotel_cluster
"""


def hotel_cluster_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel cluster: events, bookings and conversion, the recommenders' fallback order."""
    return seg.hotel_cluster_popularity(_log(spark, data_dir))


def hotel_stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: dated searches and approximate median stay length and booking lead time."""
    return seg.hotel_stay_profile(_log(spark, data_dir))


BOOKED_ROOMS_PER_NIGHT_SQL = f"""
SELECT {_HOTEL}, CAST(night AS DATE) AS night, COUNT(*) AS bookings, CAST(SUM(srch_rm_cnt) AS BIGINT) AS rooms
FROM (SELECT *, unnest(generate_series(srch_ci, srch_co - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
      FROM search_log WHERE is_booking = 1 AND srch_co > srch_ci)
GROUP BY ALL
"""


def booked_rooms_per_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy calendar: bookings and rooms per hotel and night."""
    return stays.booked_rooms_per_night(_log(spark, data_dir))


SEARCHES_BEFORE_FIRST_BOOKING_SQL = f"""
SELECT user_id, {_HOTEL}, MIN(date_time) AS first_event, ANY_VALUE(booked_at) AS first_booking,
       COUNT(*) FILTER (WHERE date_time < booked_at) AS searches_before
FROM (SELECT *, MIN(date_time) FILTER (WHERE is_booking = 1)
                OVER (PARTITION BY user_id, {_HOTEL}) AS booked_at FROM search_log)
WHERE booked_at IS NOT NULL
GROUP BY user_id, {_HOTEL}
"""


def searches_before_first_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each user looked at a hotel before first booking it."""
    return stays.searches_before_first_booking(_log(spark, data_dir))
