"""Analyst report tables: hour-by-payment revenue pivot and payment-name lookup.

The pivot has a fixed, small set of label columns (the payment code list),
so it is one aggregation by hour with one conditional sum per label, then
unpivoted. Only labels that occur in the data appear, found among those sums,
so that the rows are read once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import decode_labels
from tripmart.functions.rounding import cents, cents_to_amount
from tripmart.operators.ordering import sequence_ids
from tripmart.schema import ORDINAL, PAYMENT_LABELS

GRAND_TOTAL = "Grand Total"

# A lookup table with at most this many rows is broadcast.
MAX_BROADCAST_LOOKUP_ROWS = 1_000_000


def revenue_pivot_long(cleaned: DataFrame, labels: dict | None = None,
                       ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Revenue (exact sum of total_amount, 2 places) per pickup hour and payment
    label, in long form, plus one 'Grand Total' row per hour summing its cells.

    Rows whose code has no label are left out; every observed hour gets a
    cell (0 when empty) for every observed label.
    """
    labels = labels or PAYMENT_LABELS
    names = list(labels.values())
    labeled = cleaned.select(
        F.hour(ts_col).alias("hour"),
        decode_labels("payment_type", labels, "bigint").alias("label"),
        cents("total_amount").alias("_t"),
    ).filter(F.col("label").isNotNull())
    # NULL where no row of the hour has the label.
    wide = labeled.groupBy("hour").agg(*[
        F.sum(F.when(F.col("label") == n, F.coalesce("_t", F.lit(0)))).alias(n) for n in names])
    total = reduce(add, [F.coalesce(F.col(f"`{n}`"), F.lit(0)) for n in names])
    cells = wide.withColumn(GRAND_TOTAL, total).unpivot("hour", [*names, GRAND_TOTAL], "column_name", "_units")
    # At most one row per hour and label is left to look for labels that occur nowhere.
    occurs = F.max("_units").over(Window.partitionBy("column_name")).isNotNull()
    return cells.withColumn("_occurs", occurs).filter("_occurs").select(
        F.col("hour").cast("int"), "column_name", cents_to_amount(F.coalesce("_units", F.lit(0))).alias("amount"))


def revenue_pivot_wide(cleaned: DataFrame, labels: dict | None = None,
                       ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    """The same pivot laid out as a sheet: one row per hour, one column per
    observed label (sorted), and 'Grand Total'."""
    long = revenue_pivot_long(cleaned, labels, ts_col)
    return long.groupBy("hour").pivot("column_name").agg(F.first("amount")).orderBy("hour")


def lookup_enrich(cleaned: DataFrame, lookup: DataFrame, small: bool = True,
                  order_col: str = ORDINAL) -> DataFrame:
    """Each cleaned row, numbered 1, 2, ... in input order, with its payment
    label found by exact match on payment_type (NULL when no row matches)."""
    numbered = sequence_ids(cleaned, order_col, "row_id", start=1)
    table = lookup.select(F.col("payment_type").alias("_code"), "payment_name")
    if small:
        table = F.broadcast(table)
    joined = numbered.join(table, numbered["payment_type"] == table["_code"], "left")
    return joined.select(
        F.col("row_id").cast("bigint"), F.col("payment_type").cast("bigint"),
        "fare_amount", "tip_amount", "total_amount", "payment_name",
    )


def with_pickup_hour(cleaned: DataFrame, ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    return cleaned.withColumn("hour", F.hour(ts_col).cast("int"))
