"""Value conversions from text or loosely typed columns to the typed log.

Two integer rules exist:

* strict: an optional ``+``/``-`` then ASCII digits only, fitting 32 bits.
  Spaces, fractions, exponents, words and non-ASCII digits are rejected.
* lenient: numbers drop their fraction toward zero; text may also carry a
  decimal point (``'7.99'`` -> 7, ``'.5'`` -> 0).  Anything else, or a value
  outside 32 bits, is rejected.

A rejected value becomes null; callers decide whether a null fails the job
(:mod:`staylens.operators.validation`) or sends the row to a quarantine.
Everything here is a built-in expression, so it runs inside whole-stage
codegen and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict integer text: optional sign, ASCII digits.
STRICT_INT_REGEX = r"^[+-]?[0-9]+\z"
# Lenient integer text: optional sign, digits, optional point with digits; or a bare fraction.
LENIENT_INT_REGEX = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
# A finite decimal number with an optional exponent.
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Date and timestamp texts as the log writes them.
DATE_REGEX = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
TIMESTAMP_REGEX = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Text to int by the strict rule; null for null, empty, invalid or out-of-range text.

    One short check per value: a row has some twenty of them, and the JVM only
    compiles the code of a whole row while that stays small.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_REGEX), c.try_cast(T.IntegerType()))


def lenient_int_from_text(c: Column | str) -> Column:
    """Text to int by the lenient rule: the integral part of a plain decimal, else null."""
    c = _col(c)
    integral = F.substring_index(c, ".", 1)
    whole = F.when(integral.isin("", "+", "-"), F.lit("0")).otherwise(integral)
    return F.when(c.rlike(LENIENT_INT_REGEX), whole.try_cast(T.IntegerType()))


def binary_as_text(c: Column | str) -> Column:
    """Decode bytes as UTF-8 text; null stays null."""
    return _col(c).cast(T.StringType())


def lenient_int(c: Column | str, source_type: T.DataType) -> Column:
    """Any column to int by the lenient rule, dispatching on its physical type.

    Integers keep their value if it fits 32 bits; floating and decimal numbers
    drop the fraction toward zero; text and bytes follow
    :func:`lenient_int_from_text`.
    """
    c = _col(c)
    if isinstance(source_type, (T.StringType, T.VarcharType, T.CharType)):
        return lenient_int_from_text(c)
    if isinstance(source_type, T.BinaryType):
        return lenient_int_from_text(binary_as_text(c))
    if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType)):
        return c.cast(T.IntegerType())
    if isinstance(source_type, T.LongType):
        return c.try_cast(T.IntegerType())
    if isinstance(source_type, (T.FloatType, T.DoubleType)):
        in_range = (c > -2147483649.0) & (c < 2147483648.0) & ~F.isnan(c)
        return F.when(in_range, c.try_cast(T.IntegerType()))
    if isinstance(source_type, T.DecimalType):
        return c.try_cast(T.IntegerType())
    if isinstance(source_type, T.BooleanType):
        return c.cast(T.IntegerType())
    raise TypeError(f"no lenient int conversion from {source_type.simpleString()}")


def strict_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` naming a real calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_REGEX), c.try_cast(T.DateType()))


def strict_timestamp_ntz(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` naming a real local instant, else null (no time zone)."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_REGEX), c.try_cast(T.TimestampNTZType()))


def finite_double(c: Column | str) -> Column:
    """A finite decimal number (optional exponent) to double, else null."""
    c = _col(c)
    d = c.try_cast(T.DoubleType())
    finite = ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(c.rlike(DECIMAL_REGEX) & finite, d)
