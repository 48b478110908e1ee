"""What users do one search after another: sessions, what they looked at before, and whether they come back.

A user's rows are first merged where they share a time, and then followed in
time order within one day or hour.  Only short summaries of these parts are
followed over the whole log.  So an account that holds a large share of the log
is spread over many tasks, and none holds more than the calendar allows.
The order of rows in the log has no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.predicates import booked
from staylens.schema import HOTEL_KEY

OTHER = {"hotel_continent": "other_continent", "hotel_country": "other_country", "hotel_market": "other_market"}


def _numbered_runs(df: DataFrame, keys: list[str], start: str, end: str, pause: Column) -> DataFrame:
    """The rows with ``run``, which grows wherever a row starts more than a pause after the one before it ends."""
    in_order = Window.partitionBy(*keys).orderBy(start)
    apart = F.coalesce(F.col(start) > F.lag(end).over(in_order) + pause, F.lit(True))
    return df.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order)).drop("apart")


def user_search_sessions(log: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per run of a user's searches without a longer pause: times, events, hotels and bookings.

    Sessions are first built within each hour, and parts that touch across hours are then joined.
    """
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    moments = log.groupBy("user_id", "date_time").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(booked()).alias("bookings"), F.collect_set(F.struct(*HOTEL_KEY)).alias("hotels")
    )
    hourly = moments.withColumn("hour", F.date_trunc("hour", "date_time").cast("timestamp_ntz"))
    parts = (
        _numbered_runs(hourly, ["user_id", "hour"], "date_time", "date_time", pause)
        .groupBy("user_id", "hour", "run")
        .agg(F.min("date_time").alias("session_start"), F.max("date_time").alias("session_end"), *_added_up())
        .drop("hour", "run")
    )
    sessions = _numbered_runs(parts, ["user_id"], "session_start", "session_end", pause).groupBy("user_id", "run")
    whole = sessions.agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *_added_up())
    return whole.select("user_id", "session_start", "session_end", "events", F.size("hotels").cast("bigint").alias("hotels"), "bookings")


def _added_up() -> list[Column]:
    hotels = F.array_distinct(F.flatten(F.collect_list("hotels"))).alias("hotels")
    return [F.sum("events").alias("events"), F.sum("bookings").alias("bookings"), hotels]


def _tasks(log: DataFrame) -> int:
    """Enough tasks for each to sort a small part of the log, however large the log is."""
    return 8 * log.rdd.getNumPartitions()


def _look_back(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``last`` and ``before``: all that is needed to name the last hotel other than any given one.

    Each row stands for a part of the log, with its latest search in ``latest`` and its
    latest search of another hotel than that, if any, in ``second``.  ``last`` is the latest
    search in earlier parts, and ``before`` the latest one there of another hotel than ``last``.
    ``upto`` is ``before`` as it stands after the row's own part.
    """
    in_order = Window.partitionBy(*keys).orderBy("at")
    seen = parts.withColumn("last", F.lag("latest").over(in_order))
    changed = F.coalesce("second", F.when(F.col("last.hotel") != F.col("latest.hotel"), F.col("last")))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    turned = seen.withColumn("changed", changed).withColumn("before", F.last("changed", ignorenulls=True).over(earlier))
    return turned.withColumn("upto", F.coalesce("changed", "before")).drop("changed")


def _other_than(hotel: Column, last: str, before: str) -> Column:
    """The latest search of a hotel other than the given one."""
    return F.coalesce(F.when(F.col(last)["hotel"] != hotel, F.col(last)), F.col(before))


def last_other_hotel_before_booking(log: DataFrame) -> DataFrame:
    """For each user, booked hotel and time of booking: the last other hotel that the user searched before.

    Of several hotels searched at that time the smallest counts.
    """
    tasks = _tasks(log)
    day = F.to_date("at")
    searches = log.select("user_id", F.col("date_time").alias("at"), *HOTEL_KEY, booked().alias("booking"))
    # Days and bookings are both followed from these rows.  Filtered here, they are the same for both, and Spark shuffles them once.
    searches = searches.filter(F.col("user_id").isNotNull() & day.isNotNull()).repartition(tasks, "user_id", day).withColumn("day", day)
    by_hotel = searches.groupBy("user_id", "day", "at", *HOTEL_KEY).agg(F.count_if("booking").alias("bookings"))
    hotels = F.array_sort(F.collect_list(F.struct(F.struct(*HOTEL_KEY).alias("hotel"), "bookings"))).alias("hotels")
    by_time = by_hotel.groupBy("user_id", "day", "at").agg(hotels)
    first, second = (F.struct(F.col("at").alias("time"), F.get("hotels", F.lit(i))["hotel"].alias("hotel")) for i in (0, 1))
    chosen = F.filter("hotels", lambda h: h["bookings"] > 0)
    chosen = F.when(F.size(chosen) > 0, chosen).alias("chosen")
    moments = by_time.select("user_id", "day", "at", first.alias("latest"), F.when(F.size("hotels") > 1, second).alias("second"), chosen)
    within = _look_back(moments, ["user_id", "day"])

    # What a day leaves for later ones: its last search, and the last one of another hotel.
    left = F.max_by(F.struct("latest", F.col("upto").alias("second")), "at").alias("left")
    days = within.groupBy("user_id", "day").agg(left, (F.count("chosen") > 0).alias("asking")).select("user_id", "left.*", "asking")
    over_days = _look_back(days.repartition(tasks, "user_id").withColumn("at", F.col("latest.time")), ["user_id"])
    at_dawn = over_days.filter("asking").select("user_id", F.to_date("at").alias("day"), F.col("last").alias("dawn_last"), F.col("before").alias("dawn_before"))

    known = within.filter("chosen IS NOT NULL").join(at_dawn, ["user_id", "day"])
    known = known.select("*", F.inline("chosen")).select("*", "hotel.*")
    hotel = F.col("hotel")
    other = F.coalesce(_other_than(hotel, "last", "before"), _other_than(hotel, "dawn_last", "dawn_before")).alias("other")
    return known.select("*", other).select(
        "user_id",
        *HOTEL_KEY,
        F.col("at").alias("booking_time"),
        "bookings",
        *[F.col("other.hotel")[column].alias(name) for column, name in OTHER.items()],
        F.col("other.time").alias("other_time"),
    )


def bookings_after_return(log: DataFrame) -> DataFrame:
    """Per hotel its bookings, and those by users who had looked at it, then at another hotel, and came back.

    That is so exactly if the user first looked at the hotel before the last other hotel.
    """
    keys = ["user_id", *HOTEL_KEY]
    looks = log.select(*keys, "date_time", "is_booking").repartition(_tasks(log), *keys)
    firsts = looks.groupBy(*keys).agg(F.min("date_time").alias("first_look"), F.count_if(booked()).alias("n")).filter("n > 0").drop("n")
    told = last_other_hotel_before_booking(log).join(firsts, keys)
    returned = F.coalesce(F.sum(F.when(F.col("first_look") < F.col("other_time"), F.col("bookings"))), F.lit(0).cast("bigint"))
    counted = told.groupBy(*HOTEL_KEY).agg(F.sum("bookings").alias("bookings"), returned.alias("after_return"))
    return counted.withColumn("share", F.col("after_return") / F.col("bookings"))


def monthly_user_retention(log: DataFrame) -> DataFrame:
    """For users by the month of their first search: how many search in each later month."""
    active = log.select("user_id", F.trunc(F.to_date("date_time"), "month").alias("month")).distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counted = cohorts.groupBy("cohort", later).agg(F.count(F.lit(1)).alias("users"))
    # One row per pair of months.
    whole = F.max(F.when(F.col("months_later") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("share", F.col("users") / whole)
