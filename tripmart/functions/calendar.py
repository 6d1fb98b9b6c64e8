"""Calendar attributes of a zone-less pickup time, read as wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names in dayofweek order (1 = Sunday ... 7 = Saturday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """year, month, day, hour, minute, weekday (full English name) and quarter.

    The input is a TIMESTAMP_NTZ. Every part comes from zone-free field
    extraction; the weekday is looked up from ``dayofweek`` rather than
    formatted, because formatting converts through the session time zone and
    can move a wall-clock time that falls in a daylight-saving gap.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "weekday": F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.dayofweek(t)),
        "quarter": F.quarter(t),
    }


def full_hour(ts: Column | str) -> Column:
    """A zone-less timestamp cut to its hour, by the wall clock whatever the session's time zone."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))
