"""Deliveries of results: CSV folders and files, the console, overwrite and publish."""

from staylens.sinks.console import print_nested_ranking, print_result
from staylens.sinks.csv import (
    read_csv_lines,
    read_numbered_lines,
    write_csv_dir,
    write_single_csv,
)
from staylens.sinks.publish import check_separate_locations, deliver_once, overwrite_csv, publish_copy

__all__ = [
    "check_separate_locations",
    "deliver_once",
    "overwrite_csv",
    "print_nested_ranking",
    "print_result",
    "publish_copy",
    "read_csv_lines",
    "read_numbered_lines",
    "write_csv_dir",
    "write_single_csv",
]
