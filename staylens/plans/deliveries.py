"""Delivering a ranking: CSV folder, single CSV file, console, fan-out, overwrite, publish.

Functions of ``(spark, data_dir)`` rank the ``search_log`` table of
``data_dir``, deliver the result to fresh locations under the shared folder
(``spark.checkpoint.dir``) and return what a reader of that delivery sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import segments as seg
from staylens.operators.ranking import ranking_order
from staylens.schema import HOTEL_KEY, HOTEL_RANKING_SCHEMA
from staylens.session import fresh_location
from staylens.sinks.console import print_nested_ranking, print_rows
from staylens.sinks.csv import read_csv_lines, read_numbered_lines, write_csv_dir, write_single_csv
from staylens.sinks.publish import deliver_once, overwrite_csv, publish_copy
from staylens.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


def write_result_csv_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the couples top three as a new headerless CSV folder; return its lines parsed."""
    out = fresh_location(spark, "couples-csv")
    write_csv_dir(seg.couples_top_hotels(_log(spark, data_dir)), out)
    return read_csv_lines(spark, out, HOTEL_RANKING_SCHEMA)


WRITE_RESULT_SINGLE_CSV_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, hotel_continent, hotel_country, hotel_market) AS INTEGER)
         AS line_no,
       hotel_continent, hotel_country, hotel_market, popularity
FROM (SELECT hotel_continent, hotel_country, hotel_market, COUNT(*) AS popularity
      FROM search_log WHERE is_booking <> 1 AND srch_children_cnt > 0
      GROUP BY hotel_continent, hotel_country, hotel_market
      ORDER BY popularity DESC, hotel_continent, hotel_country, hotel_market LIMIT 3)
"""


def write_result_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the families-unbooked top three as one CSV file in rank order; return numbered lines."""
    out = fresh_location(spark, "families-csv")
    ranking = seg.families_unbooked_top_hotels(_log(spark, data_dir))
    write_single_csv(ranking, out, order=ranking_order(HOTEL_KEY))
    return read_numbered_lines(spark, out, HOTEL_RANKING_SCHEMA)


def print_result_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the couples top three with the hotel key nested; return the printed rows.

    The ranking has at most three rows, so it is collected once and both the
    console table and the returned DataFrame come from that copy.
    """
    ranking = seg.hotel_key_nested_ranking(_log(spark, data_dir))
    rows = ranking.collect()
    print_rows(ranking.columns, [tuple(r) for r in rows])
    return spark.createDataFrame(rows, ranking.schema)


def fan_out_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the couples top three once, write it as one CSV file and print it."""
    out = fresh_location(spark, "couples-fan-out")
    deliver_once(
        seg.couples_top_hotels(_log(spark, data_dir)),
        [
            lambda held: write_single_csv(held, out, order=ranking_order(HOTEL_KEY)),
            print_nested_ranking,
        ],
    )
    return read_csv_lines(spark, out, HOTEL_RANKING_SCHEMA)


def overwrite_previous_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the couples CSV output twice into one folder; the second run replaces the first."""
    out = fresh_location(spark, "couples-rerun")
    for _ in range(2):
        deliver_once(seg.couples_top_hotels(_log(spark, data_dir)), [lambda held: overwrite_csv(held.coalesce(1), out)])
    return read_csv_lines(spark, out, HOTEL_RANKING_SCHEMA)


def publish_result_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the couples CSV result, then publish its rows to a second location."""
    base = fresh_location(spark, "couples-publish")
    source, target = f"{base}/result", f"{base}/published"
    write_single_csv(seg.couples_top_hotels(_log(spark, data_dir)), source, order=ranking_order(HOTEL_KEY))
    return publish_copy(spark, source, target, HOTEL_RANKING_SCHEMA)
