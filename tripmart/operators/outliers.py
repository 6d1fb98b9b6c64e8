"""Values far outside the usual range of their group.

The usual range reaches three interquartile ranges beyond the quartiles, which
are exact. Equal values of a group are counted together, and a group's values are
cut into ranges of ``BUCKET_UNITS``. Only the ranges that hold a quartile are
ranked, each by itself, so a zone with a large share of all trips is spread
over many tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.rounding import cents

BUCKET_UNITS = 4096  # hundredths in one range of values
REACH = 3  # interquartile ranges from a quartile to the end of the usual range


def same_group(a: DataFrame, b: DataFrame, group: list[str]) -> Column:
    """Equal group columns, NULL equal to NULL; ``b`` has them with a leading underscore."""
    return reduce(and_, [a[c].eqNullSafe(b[f"_{c}"]) for c in group])


def quartile_counts(rows: DataFrame, group: list[str], measures: list[str]) -> DataFrame:
    """How often each group has each value (in hundredths) of each measure."""
    pairs = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), cents(m).alias("v")) for m in measures]))
    return rows.select(*group, pairs).filter("v is not null").groupBy(*group, "measure", "v").agg(
        F.count(F.lit(1)).alias("n"))


def usual_ranges(counts: DataFrame, group: list[str]) -> DataFrame:
    """``low`` and ``high`` end of the usual range per group and measure, in quarters of a hundredth.

    A quartile lies at the 0-based position p * (rows - 1), interpolated
    between its neighbours; four times its value is an integer.
    """
    keys = [*group, "measure"]
    counts = counts.withColumn("bucket", F.floor(F.col("v") / BUCKET_UNITS))
    buckets = counts.groupBy(*keys, "bucket").agg(F.sum("n").alias("_in")).select(
        *[F.col(c).alias(f"_{c}") for c in (*keys, "bucket")], "_in")
    own = [f"_{c}" for c in keys]
    before = Window.partitionBy(*own).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumns({"_from": F.coalesce(F.sum("_in").over(before), F.lit(0)),
                                   "_rows": F.sum("_in").over(Window.partitionBy(*own))})
    # The rows just below and above each quartile, and how many quarters of the way it lies.
    ends = {}
    for name, quarters in (("1", 1), ("3", 3)):
        steps = (F.col("_rows") - 1) * quarters
        ends[f"a{name}"] = F.shiftright(steps, 2)
        ends[f"b{name}"] = F.shiftright(steps + 3, 2)
    wanted = [(F.col("_from") <= at) & (at < F.col("_from") + F.col("_in")) for at in ends.values()]
    buckets = buckets.filter(reduce(or_, wanted))

    found = counts.join(buckets, same_group(counts, buckets, [*keys, "bucket"]))
    before = Window.partitionBy(*keys, "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("_first", F.col("_from") + F.coalesce(F.sum("n").over(before), F.lit(0)))
    at = {k: F.max(F.when((F.col("_first") <= e) & (e < F.col("_first") + F.col("n")), F.col("v"))).alias(k)
          for k, e in ends.items()}
    values = found.groupBy(*keys).agg(F.max("_rows").alias("_rows"), *at.values())
    q1, q3 = (F.lit(4) * F.col(f"a{k}") + (F.col(f"b{k}") - F.col(f"a{k}")) * (((F.col("_rows") - 1) * int(k)) % 4)
              for k in "13")
    return values.select(*keys, (q1 - REACH * (q3 - q1)).alias("low"), (q3 + REACH * (q3 - q1)).alias("high"))


def flag_unusual(rows: DataFrame, ranges: DataFrame, group: list[str], flags: dict[str, str],
                 small: bool = False) -> DataFrame:
    """Rows with at least one value outside its group's range; ``flags`` names each measure's flag.

    ``small`` tells that ``ranges`` (one row per group and measure) may be broadcast.
    """
    ends = ranges.groupBy(*group).agg(*[
        F.max(F.when(F.col("measure") == m, F.struct("low", "high"))).alias(f"_{m}") for m in flags])
    ends = ends.select(*[F.col(c).alias(f"_{c}") for c in group], *[f"_{m}" for m in flags])
    joined = rows.join(F.broadcast(ends) if small else ends, same_group(rows, ends, group))
    units = {m: 4 * cents(m) for m in flags}
    outside = {flag: F.coalesce(~units[m].between(F.col(f"_{m}.low"), F.col(f"_{m}.high")), F.lit(False))
               for m, flag in flags.items()}
    return joined.withColumns(outside).filter(reduce(or_, [F.col(f) for f in flags.values()])).select(
        *rows.columns, *flags.values())
