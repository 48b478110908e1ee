"""Path-to-path jobs: CSV and Parquet inputs, validation failures, exact CSV output."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from staylens.errors import InvalidInputError, UnsafeLocationError
from staylens.plans import jobs
from staylens.schema import LOG_COLUMNS, WORKING_COLUMNS

# Made up for the test, in record order: is_booking, adults, children, user country, continent, country, market.
SAMPLE = [(i % 2, 2, i % 3, 8, 4, 9, market) for market, n in ((31, 2), (70, 4), (5, 1)) for i in range(n)]
SAMPLE += [(0, 2, 0, 8, 6, 17, 5), (0, 2, 0, 8, 6, 17, 5), (1, 1, 0, 17, 6, 17, 5)]
COUPLES_TOP = [(4, 9, 70, 4), (4, 9, 31, 2), (6, 17, 5, 2)]


def write_text_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for row in rows:
            fh.write(",".join("" if v is None else str(v) for v in row) + "\n")


def sample_csv(folder, rows=SAMPLE, header=None, extra=True):
    header = header or (["date_time", *WORKING_COLUMNS, "hotel_cluster"] if extra else WORKING_COLUMNS)
    full = []
    for r in rows:
        by_name = dict(zip(WORKING_COLUMNS, r))
        by_name.update({"date_time": "2013-03-05 18:20:04", "hotel_cluster": "57"})
        full.append([by_name[c] for c in header])
    write_text_csv(os.path.join(folder, "part-0.csv"), header, full)
    return folder


def data_lines(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    lines = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            lines.extend(line.rstrip("\n") for line in fh if line.strip())
    return files, lines


def test_couples_job_writes_ranking_lines(spark, tmp_path):
    src = sample_csv(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    result = jobs.couples_top_hotels_job(spark, src, out)
    files, lines = data_lines(out)
    assert len(files) == 1
    assert lines == ["4,9,70,4", "4,9,31,2", "6,17,5,2"]
    assert [tuple(r) for r in result.collect()] == COUPLES_TOP


def test_couples_job_ignores_booking_column_and_order(spark, tmp_path):
    header = ["hotel_market", "user_location_country", "srch_children_cnt", "hotel_country", "srch_adults_cnt", "hotel_continent"]
    rows = [dict(zip(WORKING_COLUMNS, r)) for r in SAMPLE]
    write_text_csv(str(tmp_path / "in" / "a.csv"), header, [[r[c] for c in header] for r in rows])
    result = jobs.couples_top_hotels_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [tuple(r) for r in result.collect()] == COUPLES_TOP


def test_couples_job_fails_on_any_bad_value_and_writes_nothing(spark, tmp_path):
    # Made-up bad values for the test; one sits on a row the couples filter would drop.
    rows = SAMPLE + [(1, 4, "two", 30, 5, 12, 204), (0, 3, 2, 31, 5, 12, None), (0, 2, 1, "3O", 5, 13, 8)]
    src = sample_csv(str(tmp_path / "in"), rows)
    out = str(tmp_path / "out")
    with pytest.raises(InvalidInputError) as err:
        jobs.couples_top_hotels_job(spark, src, out)
    assert set(err.value.problems) == {"srch_children_cnt", "hotel_market", "user_location_country"}
    assert err.value.problems["hotel_market"] == "1 missing, 0 invalid"
    assert not os.path.exists(out)


def test_couples_job_refuses_existing_output(spark, tmp_path):
    src = sample_csv(str(tmp_path / "in"))
    out = tmp_path / "out"
    out.mkdir()
    (out / "keep.txt").write_text("earlier")
    with pytest.raises(Exception):
        jobs.couples_top_hotels_job(spark, src, str(out))
    assert (out / "keep.txt").read_text() == "earlier"


def test_csv_files_with_different_header_orders_fail(spark, tmp_path):
    folder = tmp_path / "in"
    write_text_csv(str(folder / "a.csv"), WORKING_COLUMNS, [SAMPLE[0]])
    reordered = list(reversed(WORKING_COLUMNS))
    write_text_csv(str(folder / "b.csv"), reordered, [tuple(reversed(SAMPLE[1]))])
    with pytest.raises(Exception):
        jobs.couples_top_hotels_job(spark, str(folder), str(tmp_path / "out"))


def test_couples_job_with_header_only(spark, tmp_path):
    src = sample_csv(str(tmp_path / "in"), rows=[])
    result = jobs.couples_top_hotels_job(spark, src, str(tmp_path / "out"))
    assert result.collect() == []


def test_domestic_job_infers_types(spark, tmp_path):
    rows = SAMPLE + [(1, 2, 0, 9, 4, 9, 31), (1, 3, 1, 9, 4, 9, 5)]
    out = str(tmp_path / "out")
    result = jobs.domestic_top_country_job(spark, sample_csv(str(tmp_path / "in"), rows), out)
    assert data_lines(out)[1] == ["9,2"]
    assert [tuple(r) for r in result.collect()] == [(9, 2)]


def test_domestic_job_without_booking_column_names_it(spark, tmp_path):
    header = WORKING_COLUMNS[1:]
    write_text_csv(str(tmp_path / "in" / "a.csv"), header, [r[1:] for r in SAMPLE])
    with pytest.raises(InvalidInputError) as err:
        jobs.domestic_top_country_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert "is_booking" in err.value.problems


def test_domestic_job_rejects_text_and_wide_types(spark, tmp_path):
    rows = [(0, 4, 1, 30, 5, 12, 2**31), (0, "a few", 1, 30, 5, 12, 204)]
    with pytest.raises(InvalidInputError) as err:
        jobs.domestic_top_country_job(spark, sample_csv(str(tmp_path / "in"), rows), str(tmp_path / "out"))
    assert set(err.value.problems) == {"hotel_market", "srch_adults_cnt"}
    assert not os.path.exists(str(tmp_path / "out"))


def test_domestic_job_rejects_empty_values(spark, tmp_path):
    rows = SAMPLE[:3] + [(0, 3, 2, 31, None, 12, 204)]
    with pytest.raises(InvalidInputError) as err:
        jobs.domestic_top_country_job(spark, sample_csv(str(tmp_path / "in"), rows), str(tmp_path / "out"))
    assert list(err.value.problems) == ["hotel_continent"]


def typed_log(spark, make_log, folder, rows):
    make_log(rows).write.parquet(folder)
    return folder


def test_families_job_from_typed_parquet(spark, make_log, tmp_path):
    # Ten families look at each of six hotels; in hotel ``n`` the first ``n`` of them book.
    rows = [(int(family < n), 1, 2, 30, 5, 12, 200 + n) for n in range(6) for family in range(10)]
    src = typed_log(spark, make_log, str(tmp_path / "in"), rows)
    out = str(tmp_path / "out")
    result = jobs.families_unbooked_top_hotels_job(spark, src, out)
    assert data_lines(out)[1] == ["5,12,200,10", "5,12,201,9", "5,12,202,8"]
    assert result.count() == 3


def test_families_job_rejects_nulls_and_wide_types(spark, make_log, tmp_path):
    rows = [(0, 3, children, 30, 5, 12, 204) for children in range(4)]
    wide = make_log(rows).withColumn("hotel_market", F.col("hotel_market").cast("long"))
    wide.write.parquet(str(tmp_path / "wide"))
    with pytest.raises(InvalidInputError) as err:
        jobs.families_unbooked_top_hotels_job(spark, str(tmp_path / "wide"), str(tmp_path / "o1"))
    assert list(err.value.problems) == ["hotel_market"]
    nulls = make_log(rows).withColumn("srch_adults_cnt", F.when(F.col("srch_children_cnt") == 1, None).otherwise(2))
    nulls.write.parquet(str(tmp_path / "nulls"))
    with pytest.raises(InvalidInputError) as err:
        jobs.families_unbooked_top_hotels_job(spark, str(tmp_path / "nulls"), str(tmp_path / "o2"))
    assert err.value.problems == {"srch_adults_cnt": "1 missing, 0 invalid"}


def test_loose_job_matches_typed_job(spark, make_log, tmp_path):
    rows = [(i % 5 - 2, 1 + i % 2, i % 3, 30, 3 + i % 4, 12, i * i % 7) for i in range(84)]
    typed = make_log(rows)
    typed.write.parquet(str(tmp_path / "typed"))
    loose = (
        typed.withColumn("is_booking", F.col("is_booking").cast("string"))
        .withColumn("srch_adults_cnt", F.concat(F.col("srch_adults_cnt").cast("string"), F.lit(".0")).cast("binary"))
        .withColumn("srch_children_cnt", F.col("srch_children_cnt").cast("double") + 0.75)
        .withColumn("user_location_country", F.col("user_location_country").cast("long"))
        .withColumn("hotel_continent", F.concat(F.lit("+00"), F.col("hotel_continent").cast("string")))
        .withColumn("hotel_country", F.col("hotel_country").cast("string").cast("binary"))
        .withColumn("hotel_market", F.concat(F.col("hotel_market").cast("string"), F.lit(".99")))
    )
    loose.write.parquet(str(tmp_path / "loose"))
    a = jobs.families_unbooked_top_hotels_job(spark, str(tmp_path / "typed"), str(tmp_path / "o1")).collect()
    b = jobs.families_unbooked_loose_job(spark, str(tmp_path / "loose"), str(tmp_path / "o2")).collect()
    assert a == b and len(a) == 3


def test_loose_job_fails_on_unconvertible_text(spark, make_log, tmp_path):
    bad = make_log([(0, 1, 3, 30, 5, 12, 204)]).withColumn("hotel_market", F.lit("ocean view"))
    bad.write.parquet(str(tmp_path / "in"))
    with pytest.raises(InvalidInputError) as err:
        jobs.families_unbooked_loose_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert err.value.problems == {"hotel_market": "0 missing, 1 invalid"}


def test_export_writes_every_row_to_one_file(spark, make_log, tmp_path):
    log = make_log([(int(adults == 4), adults, 0, 30, 5, 12, 204) for adults in range(1, 5)], partitions=3)
    log = log.withColumn("orig_destination_distance", F.when(F.col("is_booking") == 1, None).otherwise(0.1 + 0.2))
    log.write.parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    back = jobs.export_table_csv(spark, str(tmp_path / "in"), out)
    files, lines = data_lines(out)
    assert len(files) == 1 and len(lines) == 4
    first = sorted(lines)[0].split(",")
    assert first[0] == "2013-03-05 18:20:04" and first[11] == "2013-04-01"
    distances = {r["orig_destination_distance"] for r in back.collect()}
    assert distances == {None, repr(0.1 + 0.2)}
    assert back.columns == LOG_COLUMNS


def test_parallel_export_keeps_all_rows(spark, make_log, tmp_path):
    make_log([(0, 1, 0, 30, 5, 12, m) for m in range(40)], partitions=4).write.parquet(str(tmp_path / "in"))
    back = jobs.export_table_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), single_file=False)
    files, lines = data_lines(str(tmp_path / "out"))
    assert len(files) >= 2 and len(lines) == 40 and back.count() == 40


def test_refresh_and_publish(spark, tmp_path):
    src = sample_csv(str(tmp_path / "in"))
    out, target = str(tmp_path / "out"), str(tmp_path / "target")
    os.makedirs(target)
    with open(os.path.join(target, "old.csv"), "w") as fh:
        fh.write("9,9,9,9\n")
    first = jobs.refresh_and_publish(spark, src, out, target).collect()
    second = jobs.refresh_and_publish(spark, src, out, target).collect()
    assert first == second == [r for r in first]
    assert sorted(data_lines(target)[1]) == sorted(data_lines(out)[1]) == ["4,9,31,2", "4,9,70,4", "6,17,5,2"]
    assert not os.path.exists(os.path.join(target, "old.csv"))


def test_refresh_and_publish_keeps_both_on_bad_input(spark, tmp_path):
    good = sample_csv(str(tmp_path / "good"))
    out, target = str(tmp_path / "out"), str(tmp_path / "target")
    jobs.refresh_and_publish(spark, good, out, target)
    before = (data_lines(out)[1], data_lines(target)[1])
    bad = sample_csv(str(tmp_path / "bad"), SAMPLE + [(0, 1, 0, 30, 5, 12, "x")])
    with pytest.raises(InvalidInputError):
        jobs.refresh_and_publish(spark, bad, out, target)
    assert (data_lines(out)[1], data_lines(target)[1]) == before


@pytest.mark.parametrize(
    "output,target",
    [("out", "out"), ("out", "out/copy"), ("in/sub", "target"), ("out", "in")],
)
def test_refresh_and_publish_refuses_nested_locations(spark, tmp_path, output, target):
    src = sample_csv(str(tmp_path / "in"))
    with pytest.raises(UnsafeLocationError):
        jobs.refresh_and_publish(spark, src, str(tmp_path / output), str(tmp_path / target))
    assert not os.path.exists(str(tmp_path / "out" / "_SUCCESS"))


def test_domestic_job_on_header_only_csv_fails_type_check(spark, tmp_path):
    src = sample_csv(str(tmp_path / "in"), rows=[])
    with pytest.raises(InvalidInputError) as err:
        jobs.domestic_top_country_job(spark, src, str(tmp_path / "out"))
    assert set(err.value.problems) == set(WORKING_COLUMNS)


def test_export_round_trips_awkward_text_and_bytes(spark, tmp_path):
    # Made-up values for the test: quotes, commas, an empty string, a null and raw bytes.
    rows = [('say "hi", then go', "", bytearray(b"12")), (None, "plain", None)]
    df = spark.createDataFrame(rows, "note string, other string, raw binary")
    df.write.parquet(str(tmp_path / "in"))
    back = jobs.export_table_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert got == sorted([('say "hi", then go', "", "12"), (None, "plain", None)], key=repr)


def test_short_rows_count_as_missing_values(spark, tmp_path):
    """Made-up broken lines: one lacks a working column, one only an unused column at its end."""
    header = [*WORKING_COLUMNS, "hotel_cluster"]
    write_text_csv(str(tmp_path / "bad" / "a.csv"), header, [(0, 2, 0, 8, 4, 9, 31, 1), (0, 2, 0, 8, 4, 9)])
    with pytest.raises(InvalidInputError) as err:
        jobs.couples_top_hotels_job(spark, str(tmp_path / "bad"), str(tmp_path / "out"))
    assert err.value.problems == {"hotel_market": "1 missing, 0 invalid"}
    write_text_csv(str(tmp_path / "good" / "a.csv"), header, [(0, 2, 0, 8, 4, 9, 31, 1), (0, 2, 0, 8, 4, 9, 31)])
    result = jobs.couples_top_hotels_job(spark, str(tmp_path / "good"), str(tmp_path / "out"))
    assert [tuple(r) for r in result.collect()] == [(4, 9, 31, 2)]


def test_export_keeps_every_text(spark, tmp_path):
    """Made-up awkward texts: blanks at the ends, line breaks, quotes, separators and null markers."""
    texts = [" 2 ", "\ta\t", "a\nb", "a\r\nb", 'say "hi"', '"', "\\", 'end\\"', "a,b", "\\N", "n/a", "é", "", None]
    spark.createDataFrame([(t, "x", t) for t in texts], "a string, b string, c string").write.parquet(str(tmp_path / "in"))
    back = jobs.export_table_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), single_file=False)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([(t, "x", t) for t in texts], key=repr)


def test_domestic_job_rejects_digits_of_other_scripts(spark, tmp_path):
    rows = SAMPLE + [(1, 2, 0, 9, 4, 9, "\uff13\uff11")]
    with pytest.raises(InvalidInputError) as err:
        jobs.domestic_top_country_job(spark, sample_csv(str(tmp_path / "in"), rows), str(tmp_path / "out"))
    assert set(err.value.problems) == {"hotel_market"}


def test_jobs_refuse_an_empty_ranking(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 1"):
        jobs.couples_top_hotels_job(spark, sample_csv(str(tmp_path / "in")), str(tmp_path / "out"), k=0)


def test_export_refuses_nulls_that_would_be_empty_lines(spark, tmp_path):
    for name, values in (("whole", ["x", ""]), ("holes", ["x", None])):
        spark.createDataFrame([(v,) for v in values], "`a b` string").write.parquet(str(tmp_path / name))
    found = jobs.export_table_csv(spark, str(tmp_path / "whole"), str(tmp_path / "one")).collect()
    assert sorted(r[0] for r in found) == ["", "x"]
    with pytest.raises(ValueError):
        jobs.export_table_csv(spark, str(tmp_path / "holes"), str(tmp_path / "two"))
    assert not os.path.exists(str(tmp_path / "two"))
