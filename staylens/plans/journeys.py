"""Reports on how users move between hotels, over the ``search_log`` table of a data folder.

Beside each report stands SQL that states its result, for any engine that sees the table as a view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import alike, journeys, network, stays, together
from staylens.sources.tables import read_table

_HOTEL = "hotel_continent, hotel_country, hotel_market"
_OTHER = "other_continent, other_country, other_market"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


HOTELS_SEARCHED_TOGETHER_SQL = f"""
WITH seen AS (SELECT DISTINCT user_id, {_HOTEL} FROM search_log),
pairs AS (
  SELECT a.hotel_continent, a.hotel_country, a.hotel_market, b.hotel_continent AS other_continent,
         b.hotel_country AS other_country, b.hotel_market AS other_market, COUNT(*) AS common_users
  FROM seen a JOIN seen b ON a.user_id = b.user_id
   AND (a.hotel_continent, a.hotel_country, a.hotel_market) <> (b.hotel_continent, b.hotel_country, b.hotel_market)
  GROUP BY ALL)
SELECT {_HOTEL}, CAST(place AS INTEGER) AS place, {_OTHER}, common_users
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {_HOTEL} ORDER BY common_users DESC, {_OTHER}) AS place FROM pairs)
WHERE place <= 5
"""


def hotels_searched_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hotel, five others that most of its searchers also searched, to show beside it."""
    return together.hotels_searched_together(_log(spark, data_dir))


USER_SEARCH_SESSIONS_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN date_time <= LAG(date_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM search_log WINDOW w AS (PARTITION BY user_id ORDER BY date_time)),
numbered AS (SELECT *, SUM(fresh) OVER (PARTITION BY user_id ORDER BY date_time) AS session FROM marked)
SELECT user_id, MIN(date_time) AS session_start, MAX(date_time) AS session_end, COUNT(*) AS events,
       COUNT(DISTINCT ({_HOTEL})) AS hotels, COUNT(*) FILTER (WHERE is_booking = 1) AS bookings
FROM numbered GROUP BY user_id, session
"""


def user_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches of a user without a pause of over 30 minutes, for funnels and behaviour analysis."""
    return journeys.user_search_sessions(_log(spark, data_dir))


LAST_OTHER_HOTEL_BEFORE_BOOKING_SQL = f"""
WITH booked AS (
  SELECT user_id, {_HOTEL}, date_time AS booking_time, COUNT(*) AS bookings
  FROM search_log WHERE is_booking = 1 GROUP BY ALL)
SELECT user_id, {_HOTEL}, booking_time, bookings, l.c, l.n, l.m, l.t
FROM booked b LEFT JOIN LATERAL (
  SELECT s.hotel_continent AS c, s.hotel_country AS n, s.hotel_market AS m, s.date_time AS t
  FROM search_log s
  WHERE s.user_id = b.user_id AND s.date_time < b.booking_time
    AND (s.hotel_continent, s.hotel_country, s.hotel_market) <> (b.hotel_continent, b.hotel_country, b.hotel_market)
  ORDER BY t DESC, c, n, m LIMIT 1) l ON TRUE
"""


def last_other_hotel_before_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each booking, the last other hotel its user looked at: the one that competed for the guest."""
    return journeys.last_other_hotel_before_booking(_log(spark, data_dir))


BOOKINGS_AFTER_RETURN_SQL = f"""
WITH seen AS (SELECT DISTINCT user_id, {_HOTEL}, date_time FROM search_log),
booked AS (SELECT user_id, {_HOTEL}, date_time, COUNT(*) AS n FROM search_log WHERE is_booking = 1 GROUP BY ALL),
back AS (
  SELECT DISTINCT b.* FROM booked b
  JOIN (SELECT user_id, {_HOTEL}, MIN(date_time) AS first_look FROM seen GROUP BY ALL) f USING (user_id, {_HOTEL})
  JOIN seen o ON o.user_id = b.user_id AND o.date_time > f.first_look AND o.date_time < b.date_time
   AND (o.hotel_continent, o.hotel_country, o.hotel_market) <> (b.hotel_continent, b.hotel_country, b.hotel_market))
SELECT {_HOTEL}, CAST(SUM(b.n) AS BIGINT) AS bookings, CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS after_return,
       COALESCE(SUM(r.n), 0) / SUM(b.n) AS share
FROM booked b LEFT JOIN back r USING (user_id, {_HOTEL}, date_time)
GROUP BY {_HOTEL}
"""


def bookings_after_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, how many bookings come from users who had looked elsewhere and came back."""
    return journeys.bookings_after_return(_log(spark, data_dir))


PEAK_ROOMS_IN_USE_SQL = f"""
WITH nights AS (
  SELECT {_HOTEL}, night, SUM(srch_rm_cnt) AS rooms
  FROM (SELECT *, unnest(generate_series(srch_ci, srch_co - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
        FROM search_log WHERE is_booking = 1 AND srch_co > srch_ci)
  GROUP BY ALL),
peaks AS (SELECT {_HOTEL}, MAX(rooms) AS rooms FROM nights GROUP BY ALL)
SELECT {_HOTEL}, CAST(rooms AS BIGINT) AS peak_rooms, CAST(MIN(night) AS DATE) AS first_night, COUNT(*) AS peak_nights
FROM nights JOIN peaks USING ({_HOTEL}, rooms) GROUP BY {_HOTEL}, rooms
"""


def peak_rooms_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, the most rooms booked for one night, to plan capacity."""
    return stays.peak_rooms_in_use(_log(spark, data_dir))


MONTHLY_USER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(DATE_TRUNC('month', date_time) AS DATE) AS month FROM search_log),
cohorts AS (SELECT user_id, MIN(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, COUNT(*) AS size FROM cohorts GROUP BY cohort)
SELECT cohort, CAST(DATE_DIFF('month', cohort, month) AS INTEGER) AS months_later, COUNT(*) AS users, COUNT(*) / ANY_VALUE(size) AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY ALL
"""


def monthly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users by the month of their first search, how many search again in each later month."""
    return journeys.monthly_user_retention(_log(spark, data_dir))


DESTINATIONS_WITH_ALIKE_SEARCHERS_SQL = """
WITH seen AS (SELECT DISTINCT srch_destination_id AS destination, user_id FROM search_log),
sizes AS (SELECT destination, COUNT(*) AS searchers FROM seen GROUP BY destination HAVING COUNT(*) > 1),
shared AS (
  SELECT a.destination AS destination_a, b.destination AS destination_b, COUNT(*) AS users
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.destination < b.destination GROUP BY ALL)
SELECT destination_a, destination_b, users / (a.searchers + b.searchers - users) AS similarity
FROM shared JOIN sizes a ON a.destination = destination_a JOIN sizes b ON b.destination = destination_b
WHERE 2 * users >= a.searchers + b.searchers - users
"""
"""All pairs; the report may miss a few that are barely alike enough."""


def destinations_with_alike_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of searched destinations with largely the same users, such as two codes for one place."""
    return alike.destinations_with_alike_searchers(_log(spark, data_dir))


def hotel_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each hotel is among hotels that share searchers, beside plain popularity."""
    return network.hotel_network_rank(_log(spark, data_dir))
