"""Column expressions built from Spark's own functions (no Python UDFs)."""

from tripmart.functions.calendar import calendar_parts
from tripmart.functions.labels import decode_labels
from tripmart.functions.nulls import nan_to_null, nan_as_null_columns
from tripmart.functions.rounding import (
    cents,
    cents_to_amount,
    mean_cents_rounded,
    ratio_rounded,
)
from tripmart.functions.tiers import tipping_tier

__all__ = [
    "calendar_parts",
    "cents",
    "cents_to_amount",
    "decode_labels",
    "mean_cents_rounded",
    "nan_as_null_columns",
    "nan_to_null",
    "ratio_rounded",
    "tipping_tier",
]
