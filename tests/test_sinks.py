"""Deliveries: CSV folders, single files, overwrite, publish, fan-out and console."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from staylens.errors import UnsafeLocationError
from staylens.operators.ranking import ranking_order
from staylens.schema import COUNTRY_RANKING_SCHEMA, HOTEL_KEY, HOTEL_RANKING_SCHEMA
from staylens.sinks import (
    check_separate_locations,
    deliver_once,
    overwrite_csv,
    print_nested_ranking,
    publish_copy,
    read_csv_lines,
    read_numbered_lines,
    write_csv_dir,
    write_single_csv,
)


def lines_of(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh if line.strip())
    return out


def ranking(spark, rows):
    return spark.createDataFrame(rows, HOTEL_RANKING_SCHEMA).coalesce(1)


def test_csv_dir_lines(spark, tmp_path):
    out, hotels = str(tmp_path / "o"), [(4, 9, 31, 12000000000), (6, 17, None, 1)]
    write_csv_dir(ranking(spark, hotels), out)
    assert lines_of(out) == ["4,9,31,12000000000", "6,17,,1"]
    assert sorted(tuple(r) for r in read_csv_lines(spark, out, HOTEL_RANKING_SCHEMA).collect()) == hotels


def test_country_lines(spark, tmp_path):
    out = str(tmp_path / "o")
    write_csv_dir(spark.createDataFrame([(17, 40)], COUNTRY_RANKING_SCHEMA), out)
    assert lines_of(out) == ["17,40"]


def test_csv_dir_fails_when_folder_exists(spark, tmp_path):
    out = tmp_path / "o"
    out.mkdir()
    (out / "x.txt").write_text("keep")
    with pytest.raises(Exception):
        write_csv_dir(ranking(spark, [(1, 2, 3, 4)]), str(out))
    assert (out / "x.txt").read_text() == "keep"


def test_empty_result_writes_no_lines(spark, tmp_path):
    out = str(tmp_path / "o")
    write_csv_dir(ranking(spark, []), out)
    assert lines_of(out) == []


def test_single_file_in_rank_order(spark, tmp_path):
    rows = [(1, 1, m, p) for m, p in [(5, 10), (3, 40), (9, 40), (1, 7), (2, 30)]]
    df = spark.createDataFrame(rows, HOTEL_RANKING_SCHEMA).repartition(4)
    out = str(tmp_path / "o")
    write_single_csv(df, out, order=ranking_order(HOTEL_KEY))
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert lines_of(out) == ["1,1,3,40", "1,1,9,40", "1,1,2,30", "1,1,5,10", "1,1,1,7"]
    numbered = read_numbered_lines(spark, out, HOTEL_RANKING_SCHEMA).collect()
    assert [(r["line_no"], r["hotel_market"]) for r in numbered] == [(1, 3), (2, 9), (3, 2), (4, 5), (5, 1)]


def test_overwrite_replaces_leftovers(spark, tmp_path):
    out = tmp_path / "o"
    out.mkdir()
    (out / "leftover.csv").write_text("9,9,9,9\n")
    for run in range(3):
        overwrite_csv(ranking(spark, [(run, country, 1, 10 * run) for country in range(run + 1)]), str(out))
    assert not (out / "leftover.csv").exists()
    assert sorted(lines_of(str(out))) == ["2,0,1,20", "2,1,1,20", "2,2,1,20"]


def test_publish_copy_replaces_target_and_keeps_source(spark, tmp_path):
    source, target = str(tmp_path / "src"), str(tmp_path / "dst")
    weekly = [(5, 12, market, 1000 // market) for market in range(1, 26)]
    write_csv_dir(ranking(spark, weekly), source)
    os.makedirs(target)
    with open(os.path.join(target, "old.csv"), "w") as fh:
        fh.write("1,1,1,1\n")
    before = lines_of(source)
    rows = publish_copy(spark, source, target, HOTEL_RANKING_SCHEMA).collect()
    assert sorted(tuple(r) for r in rows) == weekly
    assert lines_of(source) == before
    assert not os.path.exists(os.path.join(target, "old.csv"))


@pytest.mark.parametrize("a,b", [("/x/out", "/x/out"), ("/x/out", "/x/out/pub"), ("/x/out/", "/x"), ("file:/x/a", "/x/a/b")])
def test_nested_locations_refused(spark, a, b):
    with pytest.raises(UnsafeLocationError):
        check_separate_locations(spark, a, b)


def test_separate_locations_allowed(spark):
    check_separate_locations(spark, "/x/out", "/x/output", "/y/out", "hdfs://nn/x/out")


def test_default_file_system_is_the_same_place_without_its_name(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://nn")
    try:
        for location in ("/x/out", "/x/out/pub", "/x"):
            with pytest.raises(UnsafeLocationError):
                check_separate_locations(spark, location, "hdfs://nn/x/out")
    finally:
        conf.set("fs.defaultFS", before)


def test_deliver_once_reads_input_once_and_releases(spark, tmp_path):
    df = ranking(spark, [(n, n, n, n) for n in range(6)]).filter(F.col("popularity") % 2 == 1)
    seen = []

    def failing_sink(held):
        seen.append(held.is_cached)
        raise RuntimeError("sink failed")

    with pytest.raises(RuntimeError):
        deliver_once(df, [lambda held: seen.append(held.count()), failing_sink])
    assert seen == [3, True]
    assert not df.is_cached


def test_console_prints_nested_key(spark, capsys):
    print_nested_ranking(ranking(spark, [(6, 204, 9, 77)]))
    printed = capsys.readouterr().out
    assert "hotel_id" in printed and "{6, 204, 9}" in printed


def test_print_rows_lays_out_a_table(capsys):
    from staylens.sinks.console import print_nested_rows

    print_nested_rows(["hotel_continent", "hotel_country", "hotel_market", "popularity"], [(0, 7, 1234, None), (6, 204, 9, 31000)])
    lines = capsys.readouterr().out.splitlines()
    assert lines[0] == lines[2] == lines[-1]
    assert lines[1].split("|")[1:3] == ["    hotel_id", "popularity"]
    assert lines[3].split("|")[1:3] == ["{0, 7, 1234}", "      NULL"]
    assert lines[4].split("|")[1:3] == [" {6, 204, 9}", "     31000"]
