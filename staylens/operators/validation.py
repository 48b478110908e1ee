"""Working-record checks: column types, missing values and invalid values.

A check never hides inside the query as a ``raise_error`` guard: Catalyst would
prune such a guard along with unused columns, and a guard placed after a filter
misses the rows the filter drops.  Instead each check is a pair of boolean
Columns (missing, invalid) that is counted by an aggregation.  Jobs count the
checks in the same aggregation that computes their ranking, so validating the
whole input costs no extra scan (:func:`checked_counts`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.errors import InvalidInputError
from staylens.functions.conversions import lenient_int, strict_int
from staylens.schema import NARROW_INT_TYPES


@dataclass(frozen=True)
class ColumnCheck:
    """How to tell a column's missing and invalid values apart."""

    name: str
    missing: Column
    invalid: Column


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail when any of ``columns`` is absent from ``df``."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise InvalidInputError({c: "column is missing" for c in absent})


def require_narrow_int_types(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail unless each column exists and is an integer type of at most 32 bits."""
    require_columns(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    wrong = {
        c: f"type {types[c].simpleString()} is not an integer of at most 32 bits"
        for c in columns
        if not isinstance(types[c], NARROW_INT_TYPES)
    }
    if wrong:
        raise InvalidInputError(wrong)


def typed_checks(columns: Sequence[str]) -> list[ColumnCheck]:
    """Typed integer columns: null is the only defect."""
    return [ColumnCheck(c, F.col(c).isNull(), F.lit(False)) for c in columns]


def strict_text_checks(columns: Sequence[str]) -> list[ColumnCheck]:
    """Text columns under the strict integer rule: null/empty are missing, the rest must parse."""
    checks = []
    for c in columns:
        missing = F.col(c).isNull() | (F.col(c) == "")
        checks.append(ColumnCheck(c, missing, ~missing & strict_int(c).isNull()))
    return checks


def lenient_checks(df: DataFrame, columns: Sequence[str]) -> list[ColumnCheck]:
    """Columns of any type under the lenient rule: null is missing, unconvertible is invalid."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [
        ColumnCheck(c, F.col(c).isNull(), F.col(c).isNotNull() & lenient_int(c, types[c]).isNull())
        for c in columns
    ]


def _check_aggs(checks: Sequence[ColumnCheck]) -> list[Column]:
    aggs = []
    for chk in checks:
        aggs.append(F.count_if(chk.missing).alias(f"_missing_{chk.name}"))
        aggs.append(F.count_if(chk.invalid).alias(f"_invalid_{chk.name}"))
    return aggs


def checked_counts(
    df: DataFrame,
    keys: Sequence[str],
    key_columns: Sequence[Column],
    where: Column,
    checks: Sequence[ColumnCheck],
) -> DataFrame:
    """Per key: rows passing ``where`` (``popularity``) and every check's defect counts.

    ``key_columns`` are the (possibly converted) key expressions named by
    ``keys``; ``where`` is evaluated on the same converted values.  Every
    expression is evaluated once per row in one projection (repeated
    conversions are shared), and the aggregation then only counts flags.  Keys
    whose popularity is 0 are kept so defects anywhere in the input are seen;
    drop them before ranking.
    """
    flags = []
    for chk in checks:
        flags.append(chk.missing.alias(f"_m_{chk.name}"))
        flags.append(chk.invalid.alias(f"_i_{chk.name}"))
    projected = df.select(
        *[col.alias(name) for name, col in zip(keys, key_columns)], where.alias("_keep"), *flags
    )
    aggs = [F.count_if(F.col("_keep")).cast(T.LongType()).alias("popularity")]
    for chk in checks:
        aggs.append(F.count_if(F.col(f"_m_{chk.name}")).alias(f"_missing_{chk.name}"))
        aggs.append(F.count_if(F.col(f"_i_{chk.name}")).alias(f"_invalid_{chk.name}"))
    return projected.groupBy(*keys).agg(*aggs)


def problems_in(counts_row, checks: Sequence[ColumnCheck]) -> dict[str, str]:
    """Readable defect counts per column from a row (or dict) of summed check counts."""
    problems = {}
    for chk in checks:
        missing = int(counts_row[f"_missing_{chk.name}"] or 0)
        invalid = int(counts_row[f"_invalid_{chk.name}"] or 0)
        if missing or invalid:
            problems[chk.name] = f"{missing} missing, {invalid} invalid"
    return problems


def defect_totals(checks: Sequence[ColumnCheck]) -> list[Column]:
    """Sums of the defect counts of :func:`checked_counts` output, one per check and kind."""
    return [
        F.sum(f"_{kind}_{chk.name}").alias(f"_{kind}_{chk.name}") for chk in checks for kind in ("missing", "invalid")
    ]


def assert_valid(df: DataFrame, checks: Sequence[ColumnCheck]) -> None:
    """Check the whole input in one aggregation; fail naming the bad columns."""
    row = df.agg(*_check_aggs(checks)).first()
    problems = problems_in(row, checks)
    if problems:
        raise InvalidInputError(problems)


def validation_report(text_log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: values missing (null or empty), values not strict integers, and a pass flag.

    One aggregation over the whole input, then the single result row is turned
    into one row per column.  Columns absent from the input count every row as
    missing.
    """
    aggs = []
    for c in columns:
        if c in text_log.columns:
            missing = F.col(c).isNull() | (F.col(c) == "")
            aggs.append(F.count_if(missing).alias(f"m_{c}"))
            aggs.append(F.count_if(~missing & strict_int(c).isNull()).alias(f"i_{c}"))
        else:
            aggs.append(F.count(F.lit(1)).alias(f"m_{c}"))
            aggs.append(F.lit(0).cast("long").alias(f"i_{c}"))
    totals = text_log.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"m_{c}").cast("long").alias("missing_count"),
                    F.col(f"i_{c}").cast("long").alias("invalid_count"),
                )
                for c in columns
            ]
        )
    )
    report = totals.select(rows.alias("r")).select("r.*")
    return report.withColumn("passes", (F.col("missing_count") == 0) & (F.col("invalid_count") == 0))
