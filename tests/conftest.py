"""Shared fixtures: one local Spark session and builders for small search logs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from staylens.schema import LOG_COLUMNS, LOG_SCHEMA, WORKING_COLUMNS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("staylens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Jobs write under spark.checkpoint.dir; give the test session one only where it is unset.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 fixture folders."""
    return os.environ["TEST_DATA_DIR"]


# A made-up search: a family with two rooms, one week in a hotel abroad.
BASE_ROW = {
    "date_time": dt.datetime(2013, 3, 5, 18, 20, 4),
    "site_name": 24,
    "posa_continent": 1,
    "user_location_country": 8,
    "user_location_region": 71,
    "user_location_city": 1530,
    "orig_destination_distance": 87.25,
    "user_id": 901,
    "is_mobile": 1,
    "is_package": 0,
    "channel": 4,
    "srch_ci": dt.date(2013, 4, 1),
    "srch_co": dt.date(2013, 4, 8),
    "srch_adults_cnt": 3,
    "srch_children_cnt": 1,
    "srch_rm_cnt": 2,
    "srch_destination_id": 640,
    "srch_destination_type_id": 6,
    "is_booking": 1,
    "cnt": 1,
    "hotel_continent": 4,
    "hotel_country": 9,
    "hotel_market": 31,
    "hotel_cluster": 57,
}


def log_rows(working: list[tuple], **overrides) -> list[tuple]:
    """Full 24-column rows from working tuples in record order (is_booking, adults, ...)."""
    rows = []
    for values in working:
        row = {**BASE_ROW, **dict(zip(WORKING_COLUMNS, values)), **overrides}
        rows.append(tuple(row[c] for c in LOG_COLUMNS))
    return rows


@pytest.fixture
def make_log(spark):
    def build(working: list[tuple], partitions: int = 2, **overrides):
        return spark.createDataFrame(log_rows(working, **overrides), LOG_SCHEMA).repartition(partitions)

    return build
