"""Path-to-path jobs: load, validate, rank, write, print.

Every job validates its whole input and computes its ranking in the same
aggregation, so the input is read once, and both happen in one Spark job: an
observation sums the defect counts while the top k are picked.  The top-k
rows (at most k) are collected once and written, printed and returned from
that copy.  A job that rejects its input raises
:class:`~staylens.errors.InvalidInputError` naming the columns and writes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylens.functions import predicates as P
from staylens.functions.conversions import lenient_int, strict_int
from staylens.operators.ranking import ranking_order, top_k
from staylens.operators.validation import (
    ColumnCheck,
    checked_counts,
    defect_totals,
    lenient_checks,
    problems_in,
    require_columns,
    require_narrow_int_types,
    strict_text_checks,
    typed_checks,
)
from staylens.schema import HOTEL_KEY, HOTEL_RANKING_SCHEMA, RAW_WORKING_COLUMNS, WORKING_COLUMNS
from staylens.errors import InvalidInputError
from staylens.sinks.console import print_nested_rows, print_rows
from staylens.session import path_exists
from staylens.sinks.csv import LOSSLESS_OPTIONS, read_exported_csv, write_csv_dir, write_single_csv
from staylens.sinks.publish import check_separate_locations, overwrite_csv, publish_copy
from staylens.sources.csv import read_csv_inferred, read_csv_text
from staylens.sources.tables import binary_columns_as_text


def _checked_top_k(
    df: DataFrame,
    keys: Sequence[str],
    key_columns: Sequence[Column],
    where: Column,
    checks: Sequence[ColumnCheck],
    k: int,
) -> DataFrame:
    """Validate the whole input and rank it in one Spark job; fail naming defective columns.

    The per-key counts carry the defect counts of every check; an
    :class:`~pyspark.sql.Observation` sums those while the same job picks the
    top ``k``, so nothing is cached and the input is read once.  The top-k
    rows (at most ``k``) come back as a local DataFrame.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = df.sparkSession
    counts = checked_counts(df, keys, key_columns, where, checks)
    defects = Observation("defects")
    observed = counts.observe(defects, *defect_totals(checks))
    ranking = top_k(observed.filter(F.col("popularity") > 0).select(*keys, "popularity"), keys, k)
    rows = ranking.collect()
    problems = problems_in(defects.get, checks)
    if problems:
        raise InvalidInputError(problems)
    return spark.createDataFrame(rows, ranking.schema)


def _hotel_ranking_from(
    df: DataFrame, key_columns: Sequence[Column], where: Column, checks: Sequence[ColumnCheck], k: int
) -> DataFrame:
    return _checked_top_k(df, HOTEL_KEY, key_columns, where, checks, k)


def _refuse_existing(spark: SparkSession, output: str) -> None:
    """Fail before the input is read when the output location is taken."""
    if path_exists(spark, output):
        raise FileExistsError(f"output location {output!r} already exists")


def _write_and_print(result: DataFrame, out: str, keys: Sequence[str], nested: bool) -> DataFrame:
    """Write a collected top-k as one CSV file in rank order, print it, and return it."""
    write_single_csv(result, out, order=ranking_order(keys))
    rows = [tuple(r) for r in result.collect()]
    if nested:
        print_nested_rows(result.columns, rows)
    else:
        print_rows(result.columns, rows)
    return result


def couples_ranking_from_text(text_log: DataFrame, k: int = 3) -> DataFrame:
    """Strictly typed, validated couples ranking over a text log; ``is_booking`` is never read."""
    require_columns(text_log, RAW_WORKING_COLUMNS)
    checks = strict_text_checks(RAW_WORKING_COLUMNS)
    keys = [strict_int(c) for c in HOTEL_KEY]
    return _hotel_ranking_from(text_log, keys, strict_int("srch_adults_cnt") == 2, checks, k)


def couples_top_hotels_job(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output: str,
    k: int = 3,
    multi_line: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """CSV text log -> strict typing -> couples top-k -> one headerless CSV file and the console.

    Columns are bound by header name; files with differently ordered headers
    fail.  Any null, empty or non-integer value in the six working columns,
    on any row, fails the job with per-column counts before anything is
    written; the output must not exist yet.  ``options`` go to the CSV reader.
    Returns the written rows, in
    rank order.
    """
    _refuse_existing(spark, output)
    ranking = couples_ranking_from_text(read_csv_text(spark, input_paths, multi_line, options), k)
    return _write_and_print(ranking, output, HOTEL_KEY, nested=True)


def domestic_top_country_job(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output: str,
    k: int = 1,
    multi_line: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """CSV log with inferred types -> type and null check -> domestic top country -> one CSV file.

    The seven working columns must be inferred as integers of at most 32 bits
    and hold no null, else the job fails naming them and writes nothing.
    Inference also takes digits of other scripts for numbers, so the values'
    own text is held to the strict rule.  ``options`` go to the CSV reader.
    """
    _refuse_existing(spark, output)
    require_narrow_int_types(read_csv_inferred(spark, input_paths, multi_line, options), WORKING_COLUMNS)
    log = read_csv_text(spark, input_paths, multi_line, options)
    country = strict_int("hotel_country")
    domestic = (strict_int("is_booking") == 1) & (strict_int("user_location_country") == country)
    ranking = _checked_top_k(log, ["hotel_country"], [country], domestic, strict_text_checks(WORKING_COLUMNS), k)
    return _write_and_print(ranking, output, ["hotel_country"], nested=False)


def families_unbooked_top_hotels_job(spark: SparkSession, input_path: str, output: str, k: int = 3) -> DataFrame:
    """Typed Parquet log -> type and null check -> families-unbooked top-k -> one CSV file.

    Rows with any ``is_booking`` other than 1 and at least one child count;
    each row is judged alone.
    """
    _refuse_existing(spark, output)
    log = spark.read.parquet(input_path)
    require_narrow_int_types(log, WORKING_COLUMNS)
    ranking = _hotel_ranking_from(
        log, [F.col(c) for c in HOTEL_KEY], P.families_unbooked(), typed_checks(WORKING_COLUMNS), k
    )
    return _write_and_print(ranking, output, HOTEL_KEY, nested=True)


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print the first ``rows`` rows and the schema of an input table."""
    df.limit(rows).show(rows, truncate=False)
    df.printSchema()


def families_unbooked_loose_job(spark: SparkSession, input_path: str, output: str, k: int = 3) -> DataFrame:
    """Loosely typed Parquet -> preview -> lenient int conversion -> families-unbooked top-k.

    Binary columns are read as UTF-8 text; every working column is converted
    by the lenient rule and any value that does not convert fails the job.
    """
    _refuse_existing(spark, output)
    log = binary_columns_as_text(spark.read.parquet(input_path))
    preview(log)
    require_columns(log, WORKING_COLUMNS)
    types = {f.name: f.dataType for f in log.schema.fields}

    def conv(c: str) -> Column:
        return lenient_int(c, types[c])

    where = (conv("is_booking") != 1) & (conv("srch_children_cnt") > 0)
    ranking = _hotel_ranking_from(log, [conv(c) for c in HOTEL_KEY], where, lenient_checks(log, WORKING_COLUMNS), k)
    return _write_and_print(ranking, output, HOTEL_KEY, nested=True)


def export_table_csv(spark: SparkSession, input_path: str, output: str, single_file: bool = True) -> DataFrame:
    """Parquet table -> preview -> headerless CSV of every row and column, binary as text.

    ``single_file`` writes one part file through one task; turn it off for
    large tables so every partition writes its own part in parallel.  Fails if
    ``output`` exists.  Every text value survives, white space, quotes and line
    breaks included.  Returns the written rows as string columns.

    In a table of one column a null would be an empty line, which readers of
    CSV skip, so such a table is refused before anything is written.
    """
    _refuse_existing(spark, output)
    table = binary_columns_as_text(spark.read.parquet(input_path))
    if len(table.columns) == 1 and not table.filter(F.col(f"`{table.columns[0]}`").isNull()).isEmpty():
        raise ValueError("nulls in a table of one column would be lost as empty lines")
    preview(table)
    if single_file:
        write_single_csv(table, output, options=LOSSLESS_OPTIONS)
    else:
        write_csv_dir(table, output, options=LOSSLESS_OPTIONS)
    schema = ", ".join(f"`{c}` string" for c in table.columns)
    return read_exported_csv(spark, output, schema)


def refresh_and_publish(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output: str,
    target: str,
    k: int = 3,
    multi_line: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Rerun the couples job into ``output``, then publish the same rows to ``target``.

    The ranking is computed and validated before any location is touched, so
    bad input leaves both the output and the published copy as they were.  On
    success the output is replaced, then the target.  Locations that are equal
    or nested are refused before reading.  ``options`` go to the CSV reader.
    Returns the target's rows.
    """
    paths = [input_paths] if isinstance(input_paths, str) else list(input_paths)
    check_separate_locations(spark, *paths, output, target)
    result = couples_ranking_from_text(read_csv_text(spark, paths, multi_line, options), k)
    overwrite_csv(result.coalesce(1).sortWithinPartitions(*ranking_order(HOTEL_KEY)), output)
    print_nested_rows(result.columns, [tuple(r) for r in result.collect()])
    return publish_copy(spark, output, target, HOTEL_RANKING_SCHEMA)
