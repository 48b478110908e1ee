"""Readers for the search log: Parquet tables, Parquet with binary text, CSV text."""

from staylens.sources.csv import inferred_column_types, read_csv_inferred, read_csv_text
from staylens.sources.tables import read_parquet_binary_as_text, read_table, table_path

__all__ = [
    "inferred_column_types",
    "read_csv_inferred",
    "read_csv_text",
    "read_parquet_binary_as_text",
    "read_table",
    "table_path",
]
