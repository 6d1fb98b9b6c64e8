"""Tipping tier of a group from its mean tip."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tipping_tier(sum_tip_units: Column, count: Column, scale: int = 2) -> Column:
    """Tier from the exact mean tip, first match wins.

    The mean is compared exactly as a fraction of integer hundredths:
    0 is 'No tipping'; below 1.5 (negatives included) 'Low tipping';
    1.5 to 4 inclusive 'Moderate tipping'; anything else, NULL included,
    'High tipping'.
    """
    unit = 10**scale
    s = sum_tip_units.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    # mean = s / (unit * n); compare s against threshold * unit * n exactly.
    low = n * F.lit(int(1.5 * unit))
    high = n * F.lit(4 * unit)
    return (
        F.when((n > 0) & (s == 0), F.lit("No tipping"))
        .when((n > 0) & (s < low), F.lit("Low tipping"))
        .when((n > 0) & (s >= low) & (s <= high), F.lit("Moderate tipping"))
        .otherwise(F.lit("High tipping"))
    )
