"""Trips to expect per pickup zone and hour, learned from earlier weeks.

The weekdays and hours of all zones together give the usual shape of a week.
A zone's own trips bend that shape: the more of them there are, the further.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import full_hour

WEEK_HOURS = 168
WEEKS = 3  # learned from; whole weeks, so that each weekday and hour counts alike
OWN_SHAPE_TRIPS = 20.0  # trips in a weekday's hour from which a zone's own shape outweighs the usual one


def _slot(at: str) -> Column:
    """Hour of the week, 0 at midnight before Monday."""
    return F.weekday(F.col(at).cast("date")) * 24 + F.hour(at)


def _moment(value: datetime) -> Column:
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def first_full_hour(at: datetime) -> datetime:
    hour = at.replace(minute=0, second=0, microsecond=0)
    return hour if hour == at else hour + timedelta(hours=1)


def usual_week(totals: dict[int, int]) -> list[float]:
    """Share of a week's trips in each of its hours, as the product of its weekday's and its hour's share."""
    total = sum(totals.values()) or 1
    days, hours = [0] * 7, [0] * 24
    for slot, n in totals.items():
        days[slot // 24] += n
        hours[slot % 24] += n
    return [day * hour / total ** 2 for day in days for hour in hours]


def learn_demand(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """``expected_trips`` of every zone with a trip before ``cutoff``, for each hour of the week.

    Only trips picked up before ``cutoff`` are read; the last ``WEEKS`` weeks of
    them set the numbers. Raises ValueError if there are none.
    """
    recent = F.col("tpep_pickup_datetime") >= _moment(cutoff - timedelta(weeks=WEEKS))
    earlier = trips.filter(F.col("tpep_pickup_datetime") < _moment(cutoff))
    counts = earlier.groupBy("PULocationID", _slot("tpep_pickup_datetime").alias("slot")).agg(
        F.count_if(recent).alias("n"))
    totals = dict(map(tuple, counts.groupBy("slot").agg(F.sum("n")).collect()))  # one row per hour of the week
    if not totals:
        raise ValueError("there are no earlier trips to learn demand from")
    zones = counts.groupBy("PULocationID").agg(
        F.sum("n").alias("_trips"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_own"))
    week = F.posexplode(F.array(*map(F.lit, usual_week(totals)))).alias("slot", "_share")
    usual = F.col("_trips") * F.col("_share") / WEEKS
    own = F.coalesce(F.try_element_at("_own", F.col("slot")), F.lit(0))
    return zones.select("*", week).select(
        F.col("PULocationID").alias("pickup_location_id"), "slot",
        (usual * (OWN_SHAPE_TRIPS + own) / (OWN_SHAPE_TRIPS + WEEKS * usual)).alias("expected_trips"))


def forecast_week(model: DataFrame, start: datetime) -> DataFrame:
    """``model`` laid out over the 168 full hours from ``start`` on."""
    first = first_full_hour(start)
    ahead = F.pmod(F.col("slot") - (first.weekday() * 24 + first.hour), F.lit(WEEK_HOURS))
    return model.select("pickup_location_id", (_moment(first) + F.make_dt_interval(hours=ahead)).alias("hour_start"),
                        "expected_trips")


def hourly_pickups(trips: DataFrame, start: datetime) -> DataFrame:
    """Trips per pickup zone in each of the 168 full hours from ``start`` on that has any."""
    first = first_full_hour(start)
    at = F.col("tpep_pickup_datetime")
    week = trips.filter((at >= _moment(first)) & (at < _moment(first + timedelta(hours=WEEK_HOURS))))
    return week.groupBy(F.col("PULocationID").alias("pickup_location_id"),
                        full_hour("tpep_pickup_datetime").alias("hour_start")).agg(F.count("*").alias("trip_count"))
