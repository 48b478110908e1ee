"""Printing results on the driver's console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.keys import hotel_id
from staylens.schema import HOTEL_KEY


def print_result(df: DataFrame, rows: int = 20) -> None:
    """Print up to ``rows`` rows of ``df`` as a table, values untruncated."""
    df.show(rows, truncate=False)


def print_nested_ranking(ranking: DataFrame, rows: int = 20) -> None:
    """Print a hotel ranking with the hotel key nested in one ``hotel_id`` record."""
    if all(c in ranking.columns for c in HOTEL_KEY):
        ranking = ranking.select(hotel_id(), *[F.col(c) for c in ranking.columns if c not in HOTEL_KEY])
    print_result(ranking, rows)


def _cell(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (tuple, list)):
        return "{" + ", ".join(_cell(v) for v in value) + "}"
    return str(value)


def print_rows(columns: list[str], rows: list) -> None:
    """Print rows already on the driver as a table, the way ``DataFrame.show`` lays it out.

    For small results (a top-k) that were collected anyway, so printing needs
    no further Spark job.
    """
    cells = [[_cell(v) for v in row] for row in rows]
    widths = [max([len(c), *(len(r[i]) for r in cells)]) for i, c in enumerate(columns)]
    rule = "+" + "+".join("-" * w for w in widths) + "+"
    lines = [rule, "|" + "|".join(c.rjust(w) for c, w in zip(columns, widths)) + "|", rule]
    lines += ["|" + "|".join(v.rjust(w) for v, w in zip(r, widths)) + "|" for r in cells]
    lines.append(rule)
    print("\n".join(lines))


def print_nested_rows(columns: list[str], rows: list) -> None:
    """Like :func:`print_rows`, with the three hotel key columns shown as one ``hotel_id`` record."""
    if all(c in columns for c in HOTEL_KEY):
        at = [columns.index(c) for c in HOTEL_KEY]
        rest = [i for i in range(len(columns)) if i not in at]
        columns = ["hotel_id"] + [columns[i] for i in rest]
        rows = [[tuple(r[i] for i in at)] + [r[i] for i in rest] for r in rows]
    print_rows(columns, rows)
