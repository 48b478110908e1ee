"""Estimated reports over the typed search log: fast, one pass, small memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.functions import predicates as P
from staylens.operators import activity
from staylens.operators.sketches import approx_distinct_by, approx_top_k
from staylens.schema import HOTEL_KEY
from staylens.session import fresh_location
from staylens.sources.tables import read_table


def approx_couples_top_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated three hotels most searched by couples, each count within 0.05% of couples rows."""
    return approx_top_k(read_table(spark, data_dir, "search_log"), HOTEL_KEY, 3, where=P.couples())


def approx_distinct_users_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per hotel (2% relative standard error) among all search events."""
    return approx_distinct_by(read_table(spark, data_dir, "search_log"), HOTEL_KEY, "user_id", "users")


def active_users_any_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in the 1, 7, 30 and 365 days up to each day, from summaries stored once per day."""
    location = fresh_location(spark, "daily-users")
    activity.store_daily_users(read_table(spark, data_dir, "search_log"), location)
    return activity.active_users(spark, location)
