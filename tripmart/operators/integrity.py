"""Invariant checks of a built star; every count is 0 for a sound star.

* ``<dim>_keys``: dimension rows whose key is repeated or outside 1..rows;
* ``<dim>_values``: dimension rows whose natural value is repeated;
* ``fact_null_keys``: fact rows with a NULL key;
* ``fact_dangling_keys``: fact rows with a key missing from its dimension;
* ``fact_row_difference``: |fact rows - cleansed rows|;
* ``rejoin_mismatch``: size of the multiset difference between the cleansed
  rows and the fact rejoined to natural values.

The multiset difference is one aggregation of signed row counts (+1 for a
rejoined row, -1 for a cleansed row) over the natural columns, rather than
two set differences. Key sets are broadcast only below the dimension row
limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.dimensional import (
    DIMENSION_SPECS,
    FACT_KEYS,
    FACT_MEASURES,
    Star,
    star_view,
)

NATURAL_COLUMNS = ["VendorID", "tpep_pickup_datetime", "payment_type", "PULocationID",
                   "DOLocationID", "RatecodeID", *FACT_MEASURES]


def _check(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint"))


def integrity_checks(star: Star, broadcast_rows: int = 2_000_000) -> DataFrame:
    """One row per check: check_name, violations."""
    parts = []
    sizes = {}
    for name, (key, natural) in DIMENSION_SPECS.items():
        dim = star.dims[name]
        n = sizes[name] = dim.count()
        key_counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        bad_key = (F.col("_c") > 1) | F.col(key).isNull() | (F.col(key) < 1) | (F.col(key) > F.lit(n))
        parts.append(_check(key_counts.agg(
            F.coalesce(F.sum(F.when(bad_key, F.col("_c"))), F.lit(0)).alias("violations")), f"{name}_keys"))
        value_counts = dim.groupBy(natural).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(_check(value_counts.agg(
            F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias("violations")),
            f"{name}_values"))

    fact = star.fact
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k, *_ in FACT_KEYS])
    parts.append(_check(fact.agg(F.count_if(any_null).alias("violations")), "fact_null_keys"))

    flagged = fact
    missing = []
    for i, (key, dim_name, _, _) in enumerate(FACT_KEYS):
        dim_key = DIMENSION_SPECS[dim_name][0]
        keys = star.dims[dim_name].select(F.col(dim_key).alias(key)).distinct() \
            .withColumn(f"_found{i}", F.lit(True))
        if sizes[dim_name] <= broadcast_rows:
            keys = F.broadcast(keys)
        flagged = flagged.join(keys, key, "left")
        missing.append(F.col(key).isNotNull() & F.col(f"_found{i}").isNull())
    parts.append(_check(flagged.agg(F.count_if(reduce(lambda a, b: a | b, missing)).alias("violations")),
                        "fact_dangling_keys"))

    both = fact.select(F.lit(1).alias("_s")).unionByName(star.cleansed.select(F.lit(-1).alias("_s")))
    parts.append(_check(both.agg(F.abs(F.coalesce(F.sum("_s"), F.lit(0))).alias("violations")),
                        "fact_row_difference"))

    signed = star_view(star).select(*NATURAL_COLUMNS, F.lit(1).alias("_s")).unionByName(
        star.cleansed.select(*NATURAL_COLUMNS, F.lit(-1).alias("_s")))
    per_row = signed.groupBy(*NATURAL_COLUMNS).agg(F.sum("_s").alias("_d"))
    parts.append(_check(per_row.agg(F.coalesce(F.sum(F.abs("_d")), F.lit(0)).alias("violations")),
                        "rejoin_mismatch"))
    return reduce(lambda a, b: a.unionByName(b), parts)
