"""Bring text or loosely typed logs to the typed working record or the typed log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.conversions import (
    finite_double,
    lenient_int,
    strict_date,
    strict_int,
    strict_timestamp_ntz,
)
from staylens.operators.validation import require_columns
from staylens.schema import LOG_COLUMNS, LOG_FIELDS, RAW_WORKING_COLUMNS, WORKING_COLUMNS

MALFORMED_LINE = "malformed_line"
"""Column with the whole text of a CSV line that has more or fewer fields than its header."""


def working_columns(log: DataFrame) -> DataFrame:
    """The seven working columns, chosen by name, in record order, values unchanged."""
    require_columns(log, WORKING_COLUMNS)
    return log.select(*WORKING_COLUMNS)


def strict_working_columns(text_log: DataFrame) -> DataFrame:
    """The six text working columns as ints by the strict rule, with every row marked booked.

    ``is_booking`` is 1 whatever the input holds, even when the column is
    absent: this loader serves the couples ranking, which ignores bookings.
    Rejected values become null.
    """
    require_columns(text_log, RAW_WORKING_COLUMNS)
    return text_log.select(
        F.lit(1).cast(T.IntegerType()).alias("is_booking"),
        *[strict_int(c).alias(c) for c in RAW_WORKING_COLUMNS],
    )


def lenient_working_columns(log: DataFrame) -> DataFrame:
    """The seven working columns as ints by the lenient rule, whatever their physical types."""
    require_columns(log, WORKING_COLUMNS)
    types = {f.name: f.dataType for f in log.schema.fields}
    return log.select(*[lenient_int(c, types[c]).alias(c) for c in WORKING_COLUMNS])


def _typed_value(name: str, target: T.DataType):
    if isinstance(target, T.TimestampNTZType):
        return strict_timestamp_ntz(name)
    if isinstance(target, T.DateType):
        return strict_date(name)
    if isinstance(target, T.DoubleType):
        return finite_double(name)
    return strict_int(name)


def failing_columns(text_log: DataFrame) -> Column:
    """Names of a row's working columns that are not strict ints.

    A line with more fields than the log has columns also names
    ``malformed_line``: its surplus has no column, so only the line keeps it.
    A line that is too short has nulls at its end and is judged by those.
    """
    failing = [F.when(strict_int(c).isNull(), F.lit(c)) for c in WORKING_COLUMNS]
    if MALFORMED_LINE in text_log.columns:
        unquoted = F.regexp_replace(MALFORMED_LINE, r'"(?:[^"\\]|\\.)*+"', "")
        surplus = F.size(F.split(unquoted, ",")) > len(LOG_COLUMNS)
        failing.append(F.when(F.col(MALFORMED_LINE).isNotNull() & surplus, F.lit(MALFORMED_LINE)))
    return F.array_compact(F.array(*failing))


def typed_log_with_failures(text_log: DataFrame) -> DataFrame:
    """The typed 24-column log plus ``failing_columns``: working columns that are not strict ints.

    Missing non-working columns are treated as null.
    """
    require_columns(text_log, WORKING_COLUMNS)
    typed = [
        (_typed_value(name, dtype) if name in text_log.columns else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in LOG_FIELDS
    ]
    return text_log.select(*typed, failing_columns(text_log).alias("failing_columns"))


def accepted_rows(text_log: DataFrame) -> DataFrame:
    """Rows whose working columns are all strict ints, typed like the search log."""
    typed = typed_log_with_failures(text_log)
    return typed.filter(F.size("failing_columns") == 0).drop("failing_columns")


def rejected_rows(text_log: DataFrame) -> DataFrame:
    """Rows with a failing working column, unchanged, plus the names of the failing columns."""
    require_columns(text_log, WORKING_COLUMNS)
    return text_log.withColumn("failing_columns", failing_columns(text_log)).filter(F.size("failing_columns") > 0)


def recovered_lines(text_log: DataFrame) -> DataFrame:
    """The log's rows, then as rows of their own the lines that a broken line swallowed into its last field.

    A row keeps its last field up to the first line break.  Each further
    non-empty line is cut at its commas, with quotes as plain characters;
    empty and missing fields are null, surplus ones are dropped.  ``recovered``
    tells the two kinds apart.
    """
    last = LOG_COLUMNS[-1]
    parts = F.coalesce(F.split(last, "\r?\n"), F.array(F.lit(None).cast("string")))
    swallowed = F.filter(F.slice(parts, 2, F.size(parts)), lambda line: line != "")

    def row_of(line: Column) -> Column:
        fields = F.split(line, ",")
        values = [F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(LOG_COLUMNS)]
        return F.struct(*values, F.lit(True).alias("recovered"))

    own = F.struct(*LOG_COLUMNS[:-1], F.get(parts, F.lit(0)).alias(last), F.lit(False).alias("recovered"))
    return text_log.select(F.inline(F.concat(F.array(own), F.transform(swallowed, row_of))))


def typed_by_cast(text_log: DataFrame) -> DataFrame:
    """The 24 columns cast to the typed log's types; text that does not convert becomes null."""
    return text_log.select(*[F.col(name).try_cast(dtype).alias(name) for name, dtype in LOG_FIELDS])
