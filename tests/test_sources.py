"""Readers: Parquet preview with binary text, CSV type inference report."""

from __future__ import annotations

import os

from staylens.plans import loading
from staylens.sources.csv import inferred_column_types, read_csv_inferred, read_csv_text
from staylens.sources.tables import read_parquet_binary_as_text, table_path


def test_preview_returns_real_rows_and_prints_schema(spark, data_root, capsys):
    folder = os.path.join(data_root, "sf0.001")
    sample = loading.preview_input_table(spark, folder).collect()
    printed = capsys.readouterr().out
    assert "srch_adults_cnt: string" in printed and "hotel_country: string" in printed
    table = read_parquet_binary_as_text(spark, table_path(folder, "search_log_loose"))
    assert len(sample) == min(20, table.count())
    rows = {tuple(r) for r in table.collect()}
    assert all(tuple(r) in rows for r in sample)


def test_inferred_types_report(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("a,b,c,d\n1,2.5,x,2014-08-27\n2,3,y,2014-08-28\n")
    report = [tuple(r) for r in inferred_column_types(read_csv_inferred(spark, str(path))).collect()]
    assert report == [(1, "a", "int"), (2, "b", "double"), (3, "c", "string"), (4, "d", "date")]


def test_text_reader_keeps_values_verbatim(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('a,b\n" 2 ","x\ny"\n+3,\n')
    rows = [tuple(r) for r in read_csv_text(spark, str(path)).collect()]
    assert rows == [(" 2 ", "x\ny"), ("+3", None)]
