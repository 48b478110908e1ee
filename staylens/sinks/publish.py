"""Rerunnable outputs: replace earlier output, publish a copy, deliver to several sinks once."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staylens.errors import UnsafeLocationError
from staylens.session import qualified
from staylens.sinks.csv import read_csv_lines, write_csv_dir


def _normalized(location: str) -> tuple[str, str, str]:
    parsed = urlparse(location)
    scheme = parsed.scheme if len(parsed.scheme) > 1 else ""
    path = parsed.path if scheme else location
    if scheme == "file":
        scheme = ""
    return scheme, parsed.netloc if scheme else "", posixpath.normpath(posixpath.abspath(path))


def check_separate_locations(spark: SparkSession, *locations: str) -> None:
    """Fail unless every pair of locations differs and neither contains the other.

    A location without a scheme lies in the session's default file system, so
    ``/x`` and ``hdfs://nn/x`` are the same folder where ``hdfs://nn`` is the default.
    """
    norm = [_normalized(qualified(spark, x)) for x in locations]
    for i, (*store, path) in enumerate(norm):
        for j, (*other_store, other) in enumerate(norm[:i]):
            if store == other_store and posixpath.commonpath([path, other]) in (path, other):
                raise UnsafeLocationError(f"locations {locations[j]!r} and {locations[i]!r} are equal or nested")


def overwrite_csv(df: DataFrame, out: str, options: dict[str, str] | None = None) -> None:
    """Write ``df`` as headerless CSV into ``out``, replacing whatever was there.

    Compute ``df`` before calling (for example persist and count it) when a
    failed computation must leave the earlier output in place: the old folder
    is removed when the write starts.
    """
    write_csv_dir(df, out, mode="overwrite", options=options)


def publish_copy(
    spark: SparkSession, source: str, target: str, schema: T.StructType | str, single_file: bool = True
) -> DataFrame:
    """Copy the rows of the CSV result at ``source`` to ``target``, replacing its contents.

    The rows are read and written with the result's ``schema`` (not copied as
    files), so the target holds exactly the source's rows.  The source is only
    read.  Returns the target's rows.
    """
    check_separate_locations(spark, source, target)
    rows = read_csv_lines(spark, source, schema)
    if single_file:
        rows = rows.coalesce(1)
    write_csv_dir(rows, target, mode="overwrite")
    return read_csv_lines(spark, target, schema)


def deliver_once(result: DataFrame, sinks: Sequence[Callable[[DataFrame], None]]) -> None:
    """Compute ``result`` once, hand it to every sink, and release it afterwards.

    The result is persisted and materialised before the first sink, so the
    input is read once however many sinks there are; the held copy is released
    even when a sink fails.
    """
    held = result.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        held.count()
        for sink in sinks:
            sink(held)
    finally:
        held.unpersist()
