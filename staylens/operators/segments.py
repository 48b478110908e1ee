"""The named popularity questions over the typed search log.

Each function takes the log (or any DataFrame with the working columns) and
returns a lazy DataFrame; Catalyst reads only the columns each one uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions import predicates as P
from staylens.functions.keys import hotel_id
from staylens.operators.ranking import count_by, global_row_number, ranking_order, top_k, top_k_per_group
from staylens.schema import HOTEL_KEY


def _count_if(cond: Column, name: str) -> Column:
    return F.count_if(cond).cast(T.LongType()).alias(name)


def couples_hotel_counts(log: DataFrame) -> DataFrame:
    """Searches by couples per hotel, booked or not, for hotels with any."""
    return count_by(log, HOTEL_KEY, P.couples())


def couples_top_hotels(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hotels most searched by couples."""
    return top_k(couples_hotel_counts(log), HOTEL_KEY, k)


def domestic_bookings_by_country(log: DataFrame) -> DataFrame:
    """Bookings made from within the hotel's own country, per hotel country."""
    return count_by(log, ["hotel_country"], P.domestic_booking())


def domestic_top_country(log: DataFrame, k: int = 1) -> DataFrame:
    """The hotel country with the most domestic bookings (ties to the smaller code)."""
    return top_k(domestic_bookings_by_country(log), ["hotel_country"], k)


def families_unbooked_hotel_counts(log: DataFrame) -> DataFrame:
    """Unbooked searches by parties with children, per hotel."""
    return count_by(log, HOTEL_KEY, P.families_unbooked())


def families_unbooked_top_hotels(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hotels with the most unbooked searches by parties with children."""
    return top_k(families_unbooked_hotel_counts(log), HOTEL_KEY, k)


def country_popularity(log: DataFrame) -> DataFrame:
    """Search events per hotel country, no filter."""
    return count_by(log, ["hotel_country"])


def hotel_popularity_ranking(log: DataFrame) -> DataFrame:
    """Every hotel with its event count and its place (1, 2, 3, ... no gaps, no shared ranks)."""
    counts = count_by(log, HOTEL_KEY)
    return global_row_number(counts, ranking_order(HOTEL_KEY)).select(*HOTEL_KEY, "popularity", "rank")


def booked_unbooked_by_hotel(log: DataFrame) -> DataFrame:
    """Per hotel: booked rows, other rows and all rows."""
    return log.groupBy(*HOTEL_KEY).agg(
        _count_if(P.booked(), "booked"),
        _count_if(P.unbooked() | F.col("is_booking").isNull(), "unbooked"),
        F.count(F.lit(1)).alias("total"),
    )


def hotel_booking_rate(log: DataFrame) -> DataFrame:
    """Per hotel: events, bookings and bookings / events."""
    counts = log.groupBy(*HOTEL_KEY).agg(F.count(F.lit(1)).alias("events"), _count_if(P.booked(), "bookings"))
    return counts.withColumn("booking_rate", F.col("bookings").cast("double") / F.col("events"))


def hotel_segment_counts(log: DataFrame) -> DataFrame:
    """One row per hotel with the count of every segment the rankings use, from one scan."""
    return log.groupBy(*HOTEL_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(P.couples(), "couples"),
        _count_if(P.families_unbooked(), "families_unbooked"),
        _count_if(P.booked(), "bookings"),
        _count_if(P.domestic_booking(), "domestic_bookings"),
    )


def domestic_share_by_country(log: DataFrame) -> DataFrame:
    """Per hotel country with bookings: bookings, domestic bookings and their share."""
    counts = log.filter(P.booked()).groupBy("hotel_country").agg(
        F.count(F.lit(1)).alias("bookings"), _count_if(P.domestic(), "domestic_bookings")
    )
    return counts.withColumn("domestic_share", F.col("domestic_bookings").cast("double") / F.col("bookings"))


def couples_distinct_users_by_hotel(log: DataFrame) -> DataFrame:
    """Per hotel, distinct users and events among couples' searches.

    The distinct count is planned as two aggregations (by hotel and user, then
    by hotel), each combining map-side, so a heavy user or a hot hotel never
    ships its raw rows.
    """
    return (
        log.filter(P.couples())
        .groupBy(*HOTEL_KEY)
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def couples_top_hotels_per_country(log: DataFrame, k: int = 3) -> DataFrame:
    """Within each hotel country, the ``k`` hotels most searched by couples."""
    ranked = top_k_per_group(couples_hotel_counts(log), ["hotel_country"], ["hotel_continent", "hotel_market"], k)
    return ranked.select("hotel_country", "place", "hotel_continent", "hotel_market", "popularity")


def domestic_top_country_per_continent(log: DataFrame) -> DataFrame:
    """Within each hotel continent, the country with the most domestic bookings."""
    counts = count_by(log, ["hotel_continent", "hotel_country"], P.domestic_booking())
    ranked = top_k_per_group(counts, ["hotel_continent"], ["hotel_country"], 1)
    return ranked.select("hotel_continent", "hotel_country", "popularity")


def families_unbooked_top_hotels_per_continent(log: DataFrame, k: int = 3) -> DataFrame:
    """Within each hotel continent, the ``k`` hotels with most unbooked family searches."""
    ranked = top_k_per_group(
        families_unbooked_hotel_counts(log), ["hotel_continent"], ["hotel_country", "hotel_market"], k
    )
    return ranked.select("hotel_continent", "place", "hotel_country", "hotel_market", "popularity")


def booked_top_hotels_per_user_country(log: DataFrame, k: int = 3) -> DataFrame:
    """For each country users search from, the ``k`` hotels they book most."""
    counts = count_by(log, ["user_location_country", *HOTEL_KEY], P.booked())
    ranked = top_k_per_group(counts, ["user_location_country"], HOTEL_KEY, k)
    return ranked.select("user_location_country", "place", *HOTEL_KEY, "popularity")


def monthly_couples_top_hotels(log: DataFrame, k: int = 3) -> DataFrame:
    """For each calendar month of search time (as written), the ``k`` hotels most searched by couples."""
    with_month = log.withColumn("month", F.trunc(F.to_date("date_time"), "month"))
    counts = count_by(with_month, ["month", *HOTEL_KEY], P.couples())
    ranked = top_k_per_group(counts, ["month"], HOTEL_KEY, k)
    return ranked.select("month", "place", *HOTEL_KEY, "popularity")


def daily_couples_top_hotels(log: DataFrame, k: int = 3) -> DataFrame:
    """For each calendar day of search time (as written), the ``k`` hotels most searched by couples."""
    with_day = log.withColumn("day", F.to_date("date_time"))
    counts = count_by(with_day, ["day", *HOTEL_KEY], P.couples())
    ranked = top_k_per_group(counts, ["day"], HOTEL_KEY, k)
    return ranked.select("day", "place", *HOTEL_KEY, "popularity")


def hotel_key_nested_ranking(log: DataFrame, k: int = 3) -> DataFrame:
    """The couples ranking with the hotel key nested in one ``hotel_id`` record."""
    top = couples_top_hotels(log, k)
    nested = top.select(hotel_id(), "popularity")
    return nested.select(
        F.col("hotel_id").cast("struct<hotel_continent:int,hotel_country:int,hotel_market:int>").alias("hotel_id"),
        "popularity",
    ).orderBy(F.col("popularity").desc(), *[F.col(f"hotel_id.{c}") for c in HOTEL_KEY])


def segment_top_hotels_one_pass(log: DataFrame, k: int = 3) -> DataFrame:
    """The couples, domestic and families rankings together, from one scan of the log.

    One aggregation gives every hotel's segment counts.  Each hotel row then
    becomes one candidate row per segment (the domestic candidate keyed by its
    country only), candidates are summed per segment and key (adding up a
    country's hotels), and a row number per segment keeps the best.  The plan
    is a single line from the scan, so the log is read once; every shuffle
    after the first carries at most a few rows per hotel.
    """
    per_hotel = hotel_segment_counts(log)
    null_int = F.lit(None).cast(T.IntegerType())
    candidates = F.explode(
        F.array(
            F.struct(
                F.lit("couples").alias("segment"),
                F.col("hotel_continent").alias("hotel_continent"),
                F.col("hotel_country").alias("hotel_country"),
                F.col("hotel_market").alias("hotel_market"),
                F.col("couples").alias("popularity"),
            ),
            F.struct(
                F.lit("domestic").alias("segment"),
                null_int.alias("hotel_continent"),
                F.col("hotel_country").alias("hotel_country"),
                null_int.alias("hotel_market"),
                F.col("domestic_bookings").alias("popularity"),
            ),
            F.struct(
                F.lit("families_unbooked").alias("segment"),
                F.col("hotel_continent").alias("hotel_continent"),
                F.col("hotel_country").alias("hotel_country"),
                F.col("hotel_market").alias("hotel_market"),
                F.col("families_unbooked").alias("popularity"),
            ),
        )
    )
    rows = per_hotel.select(candidates.alias("c")).select("c.*")
    summed = (
        rows.groupBy("segment", *HOTEL_KEY)
        .agg(F.sum("popularity").cast(T.LongType()).alias("popularity"))
        .filter(F.col("popularity") > 0)
    )
    ranked = top_k_per_group(summed, ["segment"], HOTEL_KEY, k)
    keep = (F.col("segment") != "domestic") | (F.col("place") == 1)
    return ranked.filter(keep).select("segment", "place", *HOTEL_KEY, "popularity")


def destination_booking_funnel(log: DataFrame) -> DataFrame:
    """Per searched destination: searches, bookings and the share of searches that book."""
    counts = log.groupBy("srch_destination_id").agg(
        F.count(F.lit(1)).alias("searches"), _count_if(P.booked(), "bookings")
    )
    return counts.withColumn("booking_rate", F.col("bookings").cast("double") / F.col("searches"))


def hotel_cluster_popularity(log: DataFrame) -> DataFrame:
    """Per hotel cluster: events, bookings and the share of events that book."""
    counts = log.groupBy("hotel_cluster").agg(F.count(F.lit(1)).alias("events"), _count_if(P.booked(), "bookings"))
    return counts.withColumn("booking_rate", F.col("bookings").cast("double") / F.col("events"))


def hotel_stay_profile(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hotel: searches with both dates, and the approximate median stay and booking lead time in days.

    Searches without a check-in or check-out date, or with check-out before
    check-in, are left out of the medians.  Medians come from Spark's
    mergeable quantile sketch: the value returned ranks within
    ``searches / accuracy`` of the true median, and each task ships one small
    sketch per hotel.
    """
    stay = F.datediff("srch_co", "srch_ci")
    ahead = F.datediff("srch_ci", F.to_date("date_time"))
    dated = log.filter(F.col("srch_ci").isNotNull() & F.col("srch_co").isNotNull() & (stay >= 0))
    return dated.groupBy(*HOTEL_KEY).agg(
        F.count(F.lit(1)).alias("searches"),
        F.percentile_approx(stay, 0.5, accuracy).cast(T.IntegerType()).alias("median_stay_days"),
        F.percentile_approx(ahead, 0.5, accuracy).cast(T.IntegerType()).alias("median_days_ahead"),
    )
