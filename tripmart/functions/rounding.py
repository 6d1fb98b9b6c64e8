"""Exact money arithmetic and half-away-from-zero rounding.

Double sums depend on the order in which partitions are combined, and a
rounded double can land on the wrong side of a half cent. Amounts that carry
two decimal places are therefore summed as integer hundredths (``cents``),
and every ratio is rounded with integer arithmetic on decimal(38, 0), so the
result is the exact rational rounded half away from zero, whatever the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str, scale: int = 2) -> Column:
    """An amount with ``scale`` decimal places as an exact integer count of units."""
    return F.round(_col(amount) * F.lit(10**scale)).cast("bigint")


def unscale(units: Column | str, places: int) -> Column:
    """units / 10^places as the double nearest the exact value.

    The division is done in decimal, where it is exact, and the decimal is
    converted to double once, so even counts beyond 2^53 round correctly.
    """
    exact = (_col(units).cast(_WIDE) / F.lit(10**places).cast(_WIDE)).cast(f"decimal(38,{places})")
    return exact.cast("double")


def cents_to_amount(units: Column | str, scale: int = 2) -> Column:
    """Integer units back to a double amount (the double nearest the exact value)."""
    return unscale(units, scale)


def half_away_quotient(num: Column | str, den: Column | str) -> Column:
    """Integer nearest to num / den, halves away from zero; NULL when den is 0.

    Both inputs must be integral. Uses an exact remainder, so no intermediate
    value is ever rounded.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    a = (F.abs(n) * F.lit(2) + F.abs(d)).cast(_WIDE)
    b = (F.abs(d) * F.lit(2)).cast(_WIDE)
    safe_b = F.when(b == 0, F.lit(1).cast(_WIDE)).otherwise(b)
    r = (a % safe_b).cast(_WIDE)
    q = ((a - r) / safe_b).cast(_WIDE)
    signed = (q * F.signum(n).cast(_WIDE) * F.signum(d).cast(_WIDE)).cast(_WIDE)
    return F.when(d == 0, F.lit(None).cast(_WIDE)).otherwise(signed)


def ratio_rounded(num: Column | str, den: Column | str, places: int,
                  factor: int = 1) -> Column:
    """factor * num / den rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` are integral (counts or integer hundredths). The
    result is a double; NULL when ``den`` is 0.
    """
    scaled = (_col(num).cast(_WIDE) * F.lit(factor * 10**places)).cast(_WIDE)
    return unscale(half_away_quotient(scaled, den), places)


def mean_cents_rounded(sum_units: Column | str, count: Column | str,
                       scale: int = 2) -> Column:
    """Mean of integer units rounded half away to whole units, as a double amount."""
    return cents_to_amount(half_away_quotient(sum_units, count), scale)
