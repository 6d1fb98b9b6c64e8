"""Gap-free sequence numbers without a single-partition window.

A global ``row_number()`` moves every row to one task, and
``monotonically_increasing_id`` leaves gaps. Here rows are cut into buckets
of consecutive order values (``order div width``). Each bucket is numbered
by a window partitioned by bucket, and buckets are shifted by the running
total of the rows in the buckets before them. Only the bucket counts (one row
per bucket) pass through an unpartitioned window, and no task sorts more than
``width`` order values' worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def sequence_ids(df: DataFrame, order_col: str, name: str, start: int = 0,
                 width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: start, start+1, ... in ascending order of ``order_col``.

    ``order_col`` must be a non-negative integral column whose values are
    unique among the rows (an input ordinal, or a first-seen ordinal).
    ``width`` must be a power of two; buckets are exact bit shifts.
    """
    shift = width.bit_length() - 1
    if width <= 0 or 1 << shift != width:
        raise ValueError("bucket width must be a power of two")
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(order_col).cast("bigint"), shift))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_base")
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(order_col)
    numbered = bucketed.join(offsets, "_bucket").withColumn(
        name,
        (F.lit(start) + F.col("_base") + F.row_number().over(in_bucket) - F.lit(1)).cast("bigint"),
    )
    return numbered.drop("_bucket", "_base")


def first_rows(df: DataFrame, n: int, order_col: str) -> DataFrame:
    """The first ``n`` rows in ascending ``order_col`` (a top-n sort, not a full sort)."""
    return df.orderBy(order_col).limit(n)
