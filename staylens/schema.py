"""Column names and schemas of the search log and of the results built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 columns of the search log, in file order, with their typed form.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("date_time", T.TimestampNTZType()),
    ("site_name", T.IntegerType()),
    ("posa_continent", T.IntegerType()),
    ("user_location_country", T.IntegerType()),
    ("user_location_region", T.IntegerType()),
    ("user_location_city", T.IntegerType()),
    ("orig_destination_distance", T.DoubleType()),
    ("user_id", T.IntegerType()),
    ("is_mobile", T.IntegerType()),
    ("is_package", T.IntegerType()),
    ("channel", T.IntegerType()),
    ("srch_ci", T.DateType()),
    ("srch_co", T.DateType()),
    ("srch_adults_cnt", T.IntegerType()),
    ("srch_children_cnt", T.IntegerType()),
    ("srch_rm_cnt", T.IntegerType()),
    ("srch_destination_id", T.IntegerType()),
    ("srch_destination_type_id", T.IntegerType()),
    ("is_booking", T.IntegerType()),
    ("cnt", T.IntegerType()),
    ("hotel_continent", T.IntegerType()),
    ("hotel_country", T.IntegerType()),
    ("hotel_market", T.IntegerType()),
    ("hotel_cluster", T.IntegerType()),
]

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]

LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

# The same log as CSV text loads it without type inference: every column a string.
TEXT_LOG_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in LOG_COLUMNS])

# Unlabeled searches: a unique id, then the log's columns without is_booking, cnt and hotel_cluster.
TEST_LOG_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in LOG_FIELDS if n not in ("is_booking", "cnt", "hotel_cluster")]
)

# Declared schemas of the tables whose layout is fixed; reading with them skips footer inference.
TABLE_SCHEMAS = {
    "search_log": LOG_SCHEMA,
    "search_log_text": TEXT_LOG_SCHEMA,
    "search_log_test": TEST_LOG_SCHEMA,
}

# A hotel is the location triple; the same market code under two countries is two hotels.
HOTEL_KEY: list[str] = ["hotel_continent", "hotel_country", "hotel_market"]

# The working record of the rankings, in record order.
WORKING_COLUMNS: list[str] = [
    "is_booking",
    "srch_adults_cnt",
    "srch_children_cnt",
    "user_location_country",
    "hotel_continent",
    "hotel_country",
    "hotel_market",
]

# The working record without is_booking: what the CSV couples job reads.
RAW_WORKING_COLUMNS: list[str] = WORKING_COLUMNS[1:]

HOTEL_RANKING_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType(), True) for n in HOTEL_KEY]
    + [T.StructField("popularity", T.LongType(), True)]
)

COUNTRY_RANKING_SCHEMA = T.StructType(
    [T.StructField("hotel_country", T.IntegerType(), True), T.StructField("popularity", T.LongType(), True)]
)

# Integer types that fit a 32-bit int without loss.
NARROW_INT_TYPES = (T.ByteType, T.ShortType, T.IntegerType)
