"""Working-record checks and the per-column validation report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.errors import InvalidInputError
from staylens.operators.records import (
    accepted_rows,
    lenient_working_columns,
    rejected_rows,
    strict_working_columns,
    working_columns,
)
from staylens.operators.validation import (
    assert_valid,
    require_narrow_int_types,
    strict_text_checks,
    typed_checks,
    validation_report,
)
from staylens.schema import LOG_COLUMNS, TEXT_LOG_SCHEMA, WORKING_COLUMNS


def text_log(spark, rows):
    """Rows as dicts of column -> text; absent columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in LOG_COLUMNS) for r in rows], TEXT_LOG_SCHEMA)


# A made-up text log row for the test; the cases below corrupt it on purpose.
GOOD = {
    "date_time": "2013-03-05 18:20:04",
    "srch_ci": "2013-04-01",
    "srch_co": "2013-04-08",
    "orig_destination_distance": "87.25",
    "user_id": "901",
    "is_booking": "1",
    "srch_adults_cnt": "3",
    "srch_children_cnt": "1",
    "user_location_country": "8",
    "hotel_continent": "4",
    "hotel_country": "9",
    "hotel_market": "31",
    "hotel_cluster": "57",
}


def test_report_counts_missing_and_invalid(spark):
    rows = [
        GOOD,
        {**GOOD, "hotel_market": ""},
        {**GOOD, "hotel_market": None},
        {**GOOD, "hotel_market": " 7"},
        {**GOOD, "is_booking": "yes"},
        {**GOOD, "is_booking": "1.0"},
        GOOD,
    ]
    report = {r["column_name"]: tuple(r)[1:] for r in validation_report(text_log(spark, rows), WORKING_COLUMNS).collect()}
    assert list(report) == WORKING_COLUMNS
    assert report["hotel_market"] == (2, 1, False)
    assert report["is_booking"] == (0, 2, False)
    assert report["srch_adults_cnt"] == (0, 0, True)


def test_strict_columns_mark_every_row_booked(spark):
    df = text_log(spark, [{**GOOD, "is_booking": "0"}, {**GOOD, "is_booking": None, "srch_adults_cnt": "2.0"}])
    out = strict_working_columns(df.drop("is_booking")).collect()
    assert [r["is_booking"] for r in out] == [1, 1]
    assert [r["srch_adults_cnt"] for r in out] == [3, None]
    assert strict_working_columns(df).columns == WORKING_COLUMNS


def test_projection_by_name(spark, make_log):
    log = make_log([(flag, 1 + flag, 4, 30 + flag, 5, 12, 204) for flag in range(3)], partitions=1)
    shuffled = log.select(*reversed(log.columns)).withColumn("extra", F.lit(1))
    assert working_columns(shuffled).collect() == working_columns(log).collect()
    assert working_columns(log).columns == WORKING_COLUMNS


def test_type_check_accepts_narrow_ints_only(spark, make_log):
    log = make_log([])
    require_narrow_int_types(log.withColumn("hotel_market", F.col("hotel_market").cast("short")), WORKING_COLUMNS)
    for wide in ("long", "double", "string"):
        with pytest.raises(InvalidInputError):
            require_narrow_int_types(log.withColumn("hotel_market", F.col("hotel_market").cast(wide)), WORKING_COLUMNS)


def test_null_check_names_columns(spark, make_log):
    log = make_log([(0, 5, 1, 30, 5, country, 204) for country in range(12, 19)])
    assert_valid(log, typed_checks(WORKING_COLUMNS))
    with_null = log.withColumn("hotel_country", F.expr("nullif(greatest(hotel_country, 17), 17)"))
    with pytest.raises(InvalidInputError) as err:
        assert_valid(with_null, typed_checks(WORKING_COLUMNS))
    assert err.value.problems == {"hotel_country": "6 missing, 0 invalid"}


def test_strict_text_check_separates_missing_and_invalid(spark):
    df = text_log(spark, [GOOD, {**GOOD, "hotel_market": ""}, {**GOOD, "hotel_market": "abc"}])
    with pytest.raises(InvalidInputError) as err:
        assert_valid(df, strict_text_checks(WORKING_COLUMNS))
    assert err.value.problems == {"hotel_market": "1 missing, 1 invalid"}


def test_quarantine_split(spark):
    rows = [
        GOOD,
        {**GOOD, "hotel_market": "3 1"},
        {**GOOD, "date_time": "2014-02-30 00:00:00", "srch_ci": "junk", "orig_destination_distance": "1e999"},
        {**GOOD, "is_booking": None, "hotel_country": "+9"},
    ]
    df = text_log(spark, rows)
    accepted = accepted_rows(df).collect()
    rejected = rejected_rows(df).collect()
    assert len(accepted) + len(rejected) == len(rows)
    assert sorted(r["hotel_country"] for r in accepted) == [9, 9]
    bad_dates = [r for r in accepted if r["date_time"] is None]
    assert len(bad_dates) == 1 and bad_dates[0]["srch_ci"] is None and bad_dates[0]["orig_destination_distance"] is None
    assert sorted(tuple(r["failing_columns"]) for r in rejected) == [("hotel_market",), ("is_booking",)]
    assert rejected[0]["hotel_market"] in ("3 1", "31")


def test_lenient_columns_keep_row_count(spark, make_log):
    log = make_log([(0, 5, 1, 30, 5, 12, market) for market in (204, 31, 8)])
    loose = log.withColumn("hotel_market", F.format_string("+%d.%d", "hotel_market", F.lit(75)))
    assert sorted(r["hotel_market"] for r in lenient_working_columns(loose).collect()) == [8, 31, 204]


def test_quarantine_load_refuses_existing_output(spark, tmp_path):
    from staylens.plans.loading import load_text_log_with_quarantine

    df = text_log(spark, [GOOD, {**GOOD, "hotel_market": "x"}])
    out = tmp_path / "typed"
    back = load_text_log_with_quarantine(df, str(out))
    assert back.count() == 1
    assert spark.read.parquet(str(out / "quarantine")).count() == 1
    with pytest.raises(FileExistsError):
        load_text_log_with_quarantine(df, str(out))
