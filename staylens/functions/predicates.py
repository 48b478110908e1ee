"""Segment predicates of the rankings, as Column expressions.

Being plain Columns (not Python lambdas), they reach the Parquet scan as
pushed filters and fuse into one ``Filter`` node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def couples() -> Column:
    """Exactly two adults, with or without children."""
    return F.col("srch_adults_cnt") == 2


def booked() -> Column:
    """The event is a booking."""
    return F.col("is_booking") == 1


def unbooked() -> Column:
    """Any flag other than 1 counts as unbooked (0, 2 and -1 alike).

    Each row is judged alone: a later booking by the same user cancels nothing.
    """
    return F.col("is_booking") != 1


def domestic() -> Column:
    """The user searched from the hotel's own country."""
    return F.col("user_location_country") == F.col("hotel_country")


def with_children() -> Column:
    """The party includes at least one child."""
    return F.col("srch_children_cnt") > 0


def domestic_booking() -> Column:
    """A booking made from within the hotel's own country."""
    return booked() & domestic()


def families_unbooked() -> Column:
    """An unbooked search by a party with children."""
    return unbooked() & with_children()
