"""Loading reports: the working record from typed, text and loosely typed logs.

Functions of ``(spark, data_dir)`` read the tables ``search_log``,
``search_log_text`` (every column text) and ``search_log_loose`` (working
columns as text, bytes or wider numbers).  SQL beside a report states its
result for engines that see the tables as views; the tests compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import records as typ
from staylens.operators.validation import validation_report
from staylens.schema import LOG_COLUMNS, RAW_WORKING_COLUMNS, WORKING_COLUMNS
from staylens.session import fresh_location, path_exists
from staylens.sources.tables import read_parquet_binary_as_text, read_table, table_path

WORKING_COLUMNS_PROJECTION_SQL = f"SELECT {', '.join(WORKING_COLUMNS)} FROM search_log"


def working_columns_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log reduced to the seven working columns, in record order."""
    return typ.working_columns(read_table(spark, data_dir, "search_log"))


def _strict_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


STRICT_WORKING_COLUMNS_SQL = (
    "SELECT 1 AS is_booking, "
    + ", ".join(f"{_strict_sql(c)} AS {c}" for c in RAW_WORKING_COLUMNS)
    + " FROM search_log_text"
)


def strict_working_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six text working columns as strict ints, every row marked booked."""
    return typ.strict_working_columns(read_table(spark, data_dir, "search_log_text"))


def _lenient_text_sql(x: str) -> str:
    digits = f"regexp_extract({x}, '^[+-]?([0-9]*)', 1)"
    integral = f"concat(regexp_extract({x}, '^([+-]?)', 1), CASE WHEN {digits} = '' THEN '0' ELSE {digits} END)"
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)') "
        f"THEN TRY_CAST({integral} AS INTEGER) END"
    )


def _lenient_double_sql(x: str) -> str:
    return f"CASE WHEN {x} > -2147483649 AND {x} < 2147483648 THEN CAST(trunc({x}) AS INTEGER) END"


LENIENT_WORKING_COLUMNS_SQL = f"""
SELECT {_lenient_text_sql('is_booking')} AS is_booking,
       {_lenient_text_sql('decode(srch_adults_cnt)')} AS srch_adults_cnt,
       {_lenient_double_sql('srch_children_cnt')} AS srch_children_cnt,
       TRY_CAST(user_location_country AS INTEGER) AS user_location_country,
       {_lenient_text_sql('hotel_continent')} AS hotel_continent,
       {_lenient_text_sql('decode(hotel_country)')} AS hotel_country,
       {_lenient_text_sql('hotel_market')} AS hotel_market
FROM search_log_loose
"""


def lenient_working_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loosely typed working columns as 32-bit ints by the lenient rule."""
    return typ.lenient_working_columns(read_table(spark, data_dir, "search_log_loose"))


WORKING_COLUMNS_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       COUNT(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS missing_count,
       COUNT(*) FILTER (WHERE {c} <> '' AND ({_strict_sql(c)}) IS NULL) AS invalid_count,
       COUNT(*) FILTER (WHERE {c} IS NULL OR {c} = '' OR ({_strict_sql(c)}) IS NULL) = 0 AS passes
FROM search_log_text"""
    for c in WORKING_COLUMNS
)


def working_columns_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per working column of the text log: missing and invalid value counts, and a pass flag."""
    return validation_report(read_table(spark, data_dir, "search_log_text"), WORKING_COLUMNS)


PARQUET_BINARY_AS_TEXT_SQL = "SELECT " + ", ".join(
    f"decode({c}) AS {c}" if c in ("srch_adults_cnt", "hotel_country") else c for c in LOG_COLUMNS
) + " FROM search_log_loose"


def parquet_binary_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loosely typed log with binary columns decoded as UTF-8 text, all else unchanged."""
    return read_parquet_binary_as_text(spark, table_path(data_dir, "search_log_loose"))


def preview_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the loosely typed log's schema and return a 20-row sample of it, binary as text."""
    table = read_parquet_binary_as_text(spark, table_path(data_dir, "search_log_loose"))
    table.printSchema()
    return table.limit(20)


def _typed_sql(c: str, kind: str) -> str:
    if kind == "timestamp":
        return (
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S') END"
        )
    if kind == "date":
        return (
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) END"
        )
    if kind == "double":
        return (
            f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"
        )
    return _strict_sql(c)


def _kind(c: str) -> str:
    return {"date_time": "timestamp", "srch_ci": "date", "srch_co": "date", "orig_destination_distance": "double"}.get(
        c, "int"
    )


TYPED_LOG_LOAD_WITH_QUARANTINE_SQL = (
    "SELECT "
    + ", ".join(f"{_typed_sql(c, _kind(c))} AS {c}" for c in LOG_COLUMNS)
    + " FROM search_log_text WHERE "
    + " AND ".join(f"({_strict_sql(c)}) IS NOT NULL" for c in WORKING_COLUMNS)
)


def load_text_log_with_quarantine(text_log: DataFrame, output: str) -> DataFrame:
    """Type a text log into ``output/accepted`` and quarantine bad rows in ``output/quarantine``.

    Accepted rows get the typed log's schema (Parquet).  Rejected rows are
    kept unchanged, with ``failing_columns`` naming the working columns that
    are not strict integers.  ``output`` must not exist yet; the job fails
    before writing anything otherwise.  The input is read twice, once per
    table.  Returns the accepted table as written.
    """
    spark = text_log.sparkSession
    if path_exists(spark, output):
        raise FileExistsError(f"output location {output!r} already exists")
    typ.accepted_rows(text_log).write.mode("errorifexists").parquet(f"{output}/accepted")
    typ.rejected_rows(text_log).write.mode("errorifexists").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/accepted")


def typed_log_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the text log into a new typed table under the shared folder, quarantining bad rows."""
    text_log = read_table(spark, data_dir, "search_log_text")
    return load_text_log_with_quarantine(text_log, fresh_location(spark, "typed-log"))
