"""Single steps of the jobs, each applied to the whole typed log of a data folder.

These expose the building blocks (row filters, the booked flag, the nested
and flattened hotel key, plain counts, plain scans) on their own, so each can
be inspected and checked separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import predicates as P
from staylens.functions.keys import flatten_hotel_id, hotel_id
from staylens.operators.ranking import count_by
from staylens.operators.segments import hotel_key_nested_ranking
from staylens.operators.records import working_columns
from staylens.schema import HOTEL_KEY, WORKING_COLUMNS
from staylens.sources.tables import read_table

_WORKING = ", ".join(WORKING_COLUMNS)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


def _filtered(spark: SparkSession, data_dir: str, where: Column) -> DataFrame:
    return working_columns(_log(spark, data_dir)).filter(where)


FILTER_COUPLES_SQL = f"SELECT {_WORKING} FROM search_log WHERE srch_adults_cnt = 2"


def filter_couples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working records of searches by exactly two adults."""
    return _filtered(spark, data_dir, P.couples())


FILTER_BOOKED_SQL = f"SELECT {_WORKING} FROM search_log WHERE is_booking = 1"


def filter_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working records of bookings."""
    return _filtered(spark, data_dir, P.booked())


FILTER_DOMESTIC_SQL = f"SELECT {_WORKING} FROM search_log WHERE user_location_country = hotel_country"


def filter_domestic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working records of searches made from the hotel's own country."""
    return _filtered(spark, data_dir, P.domestic())


FILTER_UNBOOKED_SQL = f"SELECT {_WORKING} FROM search_log WHERE is_booking <> 1"


def filter_unbooked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working records whose booking flag is anything but 1."""
    return _filtered(spark, data_dir, P.unbooked())


FILTER_WITH_CHILDREN_SQL = f"SELECT {_WORKING} FROM search_log WHERE srch_children_cnt > 0"


def filter_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working records of parties with children."""
    return _filtered(spark, data_dir, P.with_children())


BOOKED_FLAG_SQL = f"SELECT {_WORKING}, is_booking = 1 AS booked FROM search_log"


def booked_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working records with the derived ``booked`` flag."""
    return working_columns(_log(spark, data_dir)).withColumn("booked", P.booked())


def hotel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working records with the hotel key nested as ``hotel_id``."""
    log = working_columns(_log(spark, data_dir))
    return log.select(*[c for c in WORKING_COLUMNS if c not in HOTEL_KEY], hotel_id())


FLATTEN_HOTEL_KEY_SQL = """
SELECT hotel_continent, hotel_country, hotel_market, COUNT(*) AS popularity
FROM search_log WHERE srch_adults_cnt = 2
GROUP BY hotel_continent, hotel_country, hotel_market
ORDER BY popularity DESC, hotel_continent, hotel_country, hotel_market
LIMIT 3
"""


def flatten_hotel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested couples ranking flattened back to four columns, as CSV output needs."""
    return flatten_hotel_id(hotel_key_nested_ranking(_log(spark, data_dir)))


COUNT_BY_HOTEL_SQL = f"""
SELECT {", ".join(HOTEL_KEY)}, COUNT(*) AS popularity FROM search_log GROUP BY {", ".join(HOTEL_KEY)}
"""


def count_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hotel, no filter."""
    return count_by(_log(spark, data_dir), HOTEL_KEY)


POPULARITY_BY_HOTEL_SQL = COUNT_BY_HOTEL_SQL


def popularity_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null key values per hotel; equal to the row count since the key is never null in a group."""
    return _log(spark, data_dir).groupBy(*HOTEL_KEY).agg(F.count("hotel_market").alias("popularity"))


SCAN_PARQUET_SQL = "SELECT * FROM search_log"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log as stored, every row and column."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/search_log.parquet")
