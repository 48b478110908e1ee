"""Column expressions: segment predicates, the hotel key and value conversions."""

from staylens.functions.conversions import (
    binary_as_text,
    finite_double,
    lenient_int,
    lenient_int_from_text,
    strict_date,
    strict_int,
    strict_timestamp_ntz,
)
from staylens.functions.keys import flatten_hotel_id, hotel_id
from staylens.functions.predicates import (
    booked,
    couples,
    domestic,
    domestic_booking,
    families_unbooked,
    unbooked,
    with_children,
)

__all__ = [
    "binary_as_text",
    "booked",
    "couples",
    "domestic",
    "domestic_booking",
    "families_unbooked",
    "finite_double",
    "flatten_hotel_id",
    "hotel_id",
    "lenient_int",
    "lenient_int_from_text",
    "strict_date",
    "strict_int",
    "strict_timestamp_ntz",
    "unbooked",
    "with_children",
]
