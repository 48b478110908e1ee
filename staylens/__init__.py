"""staylens: hotel-search log analytics on Spark DataFrames.

The library answers popularity questions over a log of hotel search events
(one row per search, booked or not): which hotels couples look at most, which
country books most from inside itself, which hotels families look at without
booking, and many breakdowns of those counts.  It also loads the log from CSV
text or loosely typed Parquet into one validated schema, exports tables to CSV,
republishes results, keeps streaming counts up to date and learns simple
recommenders from the log.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the scan
and plans partial (map-side) aggregation before each shuffle.
"""

__version__ = "0.1.0"
