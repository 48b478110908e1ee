"""The composite hotel key as one nested record, and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.schema import HOTEL_KEY


def hotel_id() -> Column:
    """The hotel key (continent, country, market) as one struct column ``hotel_id``."""
    return F.struct(*[F.col(c) for c in HOTEL_KEY]).alias("hotel_id")


def flatten_hotel_id(df: DataFrame, key: str = "hotel_id") -> DataFrame:
    """Replace a nested hotel key by its three columns, keeping the other columns after it."""
    rest = [c for c in df.columns if c != key]
    return df.select(*[F.col(f"{key}.{c}").alias(c) for c in HOTEL_KEY], *rest)
