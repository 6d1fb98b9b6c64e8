"""How many taxis carry passengers at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import full_hour
from tripmart.operators.corrections import TRIP_KEY


def _second_of_hour(ts: Column) -> Column:
    return F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def taxis_in_use(trips: DataFrame) -> DataFrame:
    """Peak and mean number of trips under way in every full hour that has any.

    A trip is under way from its pickup up to, but not including, its dropoff;
    rows that agree in all of ``TRIP_KEY`` are one trip. Trips are cut at full
    hours, so every hour is worked out by itself, from one row for each moment
    at which its number of trips changes.
    """
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    last = full_hour(F.timestamp_add("MICROSECOND", F.lit(-1), end))
    hours = F.sequence(full_hour(start), last, F.expr("INTERVAL 1 HOUR"))
    parts = trips.select(*TRIP_KEY).distinct().filter(start < end).select(
        start.alias("begun"), end.alias("ended"), F.explode(hours).alias("hour_start"))
    next_hour = F.timestamp_add("HOUR", F.lit(1), F.col("hour_start"))
    begins, stays = F.greatest("begun", "hour_start"), F.col("ended") >= next_hour
    begin_second = _second_of_hour(begins)
    end_second = F.when(stays, F.lit(3600)).otherwise(_second_of_hour(F.col("ended")))
    # Each part adds a taxi from its start on and, if it ends in this hour, takes it away again.
    seconds = (end_second - begin_second).cast("decimal(18,6)")
    events = parts.select("hour_start", F.inline(F.array(
        F.struct(begins.alias("at"), F.lit(1).alias("step"), seconds.alias("seconds")),
        F.struct(F.when(~stays, F.col("ended")).alias("at"), F.lit(-1).alias("step"),
                 F.lit(0).cast("decimal(18,6)").alias("seconds"))))).filter(F.col("at").isNotNull())
    moments = events.groupBy("hour_start", "at").agg(F.sum("step").alias("step"), F.sum("seconds").alias("seconds"))
    taxis = F.sum("step").over(Window.partitionBy("hour_start").orderBy("at")).alias("taxis")
    in_hour = moments.select("hour_start", "at", "seconds", taxis).groupBy("hour_start", "taxis").agg(
        F.min("at").alias("at"), F.sum("seconds").alias("seconds"))
    return in_hour.groupBy("hour_start").agg(
        F.max("taxis").cast("bigint").alias("peak_taxis"), F.max_by("at", "taxis").alias("peak_time"),
        (F.sum("seconds").cast("double") / 3600).alias("mean_taxis"))
