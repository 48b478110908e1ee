"""What bookings mean for a hotel's calendar and for the searches that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.predicates import booked
from staylens.operators.joins import spread_left_join
from staylens.schema import HOTEL_KEY


def booked_rooms_per_night(log: DataFrame) -> DataFrame:
    """Per hotel and night with any booking, the bookings that cover it and their rooms.

    A booking covers the nights from check-in up to the one before check-out.
    Equal stays are added up before they are laid out into nights.
    """
    stays = log.filter(booked() & (F.col("srch_co") > F.col("srch_ci")))
    stays = stays.groupBy(*HOTEL_KEY, "srch_ci", "srch_co").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("srch_rm_cnt").alias("rooms")
    )
    night = F.explode(F.sequence("srch_ci", F.date_sub("srch_co", 1))).alias("night")
    nights = stays.select(*HOTEL_KEY, night, "bookings", "rooms")
    return nights.groupBy(*HOTEL_KEY, "night").agg(F.sum("bookings").alias("bookings"), F.sum("rooms").alias("rooms"))


def peak_rooms_in_use(log: DataFrame) -> DataFrame:
    """Per hotel: the most rooms booked for one night, the first such night and how many there are.

    Every stay adds its rooms at check-in and takes them off at check-out, so a
    stay of many years costs two rows.  Between two neighbouring dates nothing changes.
    """
    stays = log.filter(booked() & (F.col("srch_co") > F.col("srch_ci")))
    rooms = F.coalesce("srch_rm_cnt", F.lit(0))
    changes = F.array(
        F.struct(F.col("srch_ci").alias("night"), F.lit(1).alias("stays"), rooms.alias("rooms")),
        F.struct(F.col("srch_co").alias("night"), F.lit(-1).alias("stays"), (-rooms).alias("rooms")),
    )
    by_night = stays.select(*HOTEL_KEY, F.inline(changes)).groupBy(*HOTEL_KEY, "night").agg(F.sum("stays").alias("stays"), F.sum("rooms").alias("rooms"))
    in_order = Window.partitionBy(*HOTEL_KEY).orderBy("night")
    spans = by_night.select(
        *HOTEL_KEY,
        "night",
        F.sum("stays").over(in_order).alias("stays"),
        F.sum("rooms").over(in_order).alias("rooms"),
        F.date_diff(F.lead("night").over(in_order), "night").cast("bigint").alias("nights"),
    ).filter("stays > 0")
    levels = spans.groupBy(*HOTEL_KEY, "rooms").agg(F.min("night").alias("first_night"), F.sum("nights").alias("nights"))
    peak = levels.groupBy(*HOTEL_KEY).agg(F.max(F.struct("rooms", "first_night", "nights")).alias("p"))
    return peak.select(*HOTEL_KEY, F.col("p.rooms").alias("peak_rooms"), "p.first_night", F.col("p.nights").alias("peak_nights"))


def searches_before_first_booking(log: DataFrame) -> DataFrame:
    """Per user and hotel they booked: first event, first booking, and the events before that booking."""
    keys = ["user_id", *HOTEL_KEY]
    firsts = log.groupBy(*keys).agg(
        F.min("date_time").alias("first_event"), F.min(F.when(booked(), F.col("date_time"))).alias("first_booking")
    )
    events = spread_left_join(log.select(*keys, "date_time"), firsts.filter("first_booking IS NOT NULL"), keys)
    before = F.count(F.when(F.col("date_time") < F.col("first_booking"), 1)).alias("searches_before")
    return events.filter("first_booking IS NOT NULL").groupBy(*keys, "first_event", "first_booking").agg(before)
