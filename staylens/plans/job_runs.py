"""The Parquet jobs run on the tables of a data folder, writing under the shared folder.

Each function takes ``(spark, data_dir)``, runs one job of
:mod:`staylens.plans.jobs` or :mod:`staylens.plans.history` on the folder's
tables, writes to a fresh location under ``spark.checkpoint.dir`` and returns
the rows as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.records import recovered_lines
from staylens.plans import history, jobs
from staylens.plans.loading import LENIENT_WORKING_COLUMNS_SQL
from staylens.session import fresh_location
from staylens.sources.tables import read_table, table_path


def families_unbooked_top_hotels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log -> checked families-unbooked top three -> one CSV file and the console."""
    return jobs.families_unbooked_top_hotels_job(
        spark, table_path(data_dir, "search_log"), fresh_location(spark, "families-job")
    )


FAMILIES_UNBOOKED_LOOSE_TOP3_SQL = f"""
SELECT hotel_continent, hotel_country, hotel_market, COUNT(*) AS popularity
FROM ({LENIENT_WORKING_COLUMNS_SQL})
WHERE is_booking <> 1 AND srch_children_cnt > 0
GROUP BY hotel_continent, hotel_country, hotel_market
ORDER BY popularity DESC, hotel_continent, hotel_country, hotel_market
LIMIT 3
"""


def families_unbooked_loose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loosely typed log -> lenient typing -> families-unbooked top three -> one CSV file."""
    return jobs.families_unbooked_loose_job(
        spark, table_path(data_dir, "search_log_loose"), fresh_location(spark, "families-loose-job")
    )


TEXT_TABLE_CSV_EXPORT_SQL = "SELECT * FROM search_log_text_clean"


def text_table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a log of free text to headerless CSV and read back exactly what it held."""
    return jobs.export_table_csv(
        spark, table_path(data_dir, "search_log_text_clean"), fresh_location(spark, "export-text"), single_file=False
    )


def swallowed_line_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text log with the lines that broken lines had swallowed as rows of their own."""
    out = fresh_location(spark, "recovered-log")
    recovered_lines(read_table(spark, data_dir, "search_log_text")).write.parquet(out)
    return spark.read.parquet(out)


def export_table_parallel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole typed log to headerless CSV, one part file per partition."""
    return jobs.export_table_csv(
        spark, table_path(data_dir, "search_log"), fresh_location(spark, "export-parallel"), single_file=False
    )


DAILY_COUPLES_RANKING_HISTORY_SQL = """
SELECT day, CAST(place AS INTEGER) AS place, hotel_continent, hotel_country, hotel_market, popularity FROM (
  SELECT CAST(date_time AS DATE) AS day, hotel_continent, hotel_country, hotel_market, COUNT(*) AS popularity,
         ROW_NUMBER() OVER (PARTITION BY CAST(date_time AS DATE)
                            ORDER BY COUNT(*) DESC, hotel_continent, hotel_country, hotel_market) AS place
  FROM search_log WHERE srch_adults_cnt = 2
  GROUP BY CAST(date_time AS DATE), hotel_continent, hotel_country, hotel_market)
WHERE place <= 3
"""


def daily_couples_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily couples history, then rerun the latest 30 days as late rows would require.

    The rerun replaces only those days, so the table equals one clean run.
    """
    log = read_table(spark, data_dir, "search_log")
    path = fresh_location(spark, "daily-couples-history")
    history.update_daily_couples_history(log, path)
    latest = log.agg(F.max("date_time").alias("m")).first()["m"]
    if latest is not None:
        last_day = latest.date()
        recent = [last_day - dt.timedelta(days=i) for i in range(30)]
        history.update_daily_couples_history(log, path, days=recent)
    return history.read_daily_couples_history(spark, path)
