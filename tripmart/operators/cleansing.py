"""Row cleansing: incomplete rows, exact repeats, required fields and business rules.

Three cleansing policies exist and are kept apart:

* ``pipeline``: drop rows with a NULL anywhere, then keep the first of each
  set of identical rows (the warehouse load);
* ``nulls_only``: drop rows with a NULL anywhere, keep repeats;
* ``audited``: keep the first of identical rows, drop rows missing a
  required field, then drop rows that break any business rule (the quality
  report), with an audit of what each step removed.

NaN must already be NULL (the sources convert it). Exact-repeat detection is
one aggregation over every data column, which combines copies map-side before
the shuffle, so a group of copies holding a large share of the rows never
lands whole on one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rounding import half_away_quotient
from tripmart.schema import ORDINAL, REQUIRED_COLUMNS


@dataclass(frozen=True)
class Rule:
    """A business rule: the predicate is true when a row VIOLATES the rule."""

    name: str
    columns: tuple[str, ...]
    violated: Callable[[], Column]


# The six trip rules, in report order. A comparison with NULL is not a
# violation; that is applied by ``rule_flags``.
TRIP_RULES: list[Rule] = [
    Rule("negative_fare_amount", ("fare_amount",),
         lambda: F.col("fare_amount") < 0),
    Rule("zero_or_negative_trip_distance", ("trip_distance",),
         lambda: F.col("trip_distance") <= 0),
    Rule("zero_passenger_count", ("passenger_count",),
         lambda: F.col("passenger_count") == 0),
    Rule("missing_passenger_count", ("passenger_count",),
         lambda: F.col("passenger_count").isNull()),
    Rule("total_less_than_fare", ("total_amount", "fare_amount"),
         lambda: F.col("total_amount") < F.col("fare_amount")),
    Rule("dropoff_before_pickup", ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
         lambda: F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")),
]


def data_columns(df: DataFrame) -> list[str]:
    """All columns except bookkeeping ones (names starting with an underscore)."""
    return [c for c in df.columns if not c.startswith("_")]


def applicable_rules(df: DataFrame, rules: list[Rule] | None = None) -> list[Rule]:
    """Rules whose columns all exist in ``df``; the others are skipped."""
    present = set(df.columns)
    return [r for r in (TRIP_RULES if rules is None else rules) if set(r.columns) <= present]


def rule_flags(df: DataFrame, rules: list[Rule] | None = None) -> dict[str, Column]:
    """One never-NULL boolean per applicable rule, true on violation."""
    return {r.name: F.coalesce(r.violated(), F.lit(False)) for r in applicable_rules(df, rules)}


def any_violation(df: DataFrame, rules: list[Rule] | None = None) -> Column:
    flags = list(rule_flags(df, rules).values())
    return reduce(or_, flags, F.lit(False))


def _all_present(cols: list[str]) -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in cols], F.lit(True))


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with no NULL in any data column (written as IsNotNull filters,
    which reach the Parquet scan)."""
    cols = data_columns(df) if columns is None else columns
    return df.filter(_all_present(cols))


def required_present(df: DataFrame, required: list[str] | None = None) -> Column:
    """True when the row has every required field that the table has; with
    none of them in the table, every data column is required."""
    wanted = REQUIRED_COLUMNS if required is None else required
    present = [c for c in wanted if c in df.columns]
    return _all_present(present if present else data_columns(df))


def drop_missing_required(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    return df.filter(required_present(df, required))


def flag_violations(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    return df.withColumns(rule_flags(df, rules))


def drop_violations(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Keep rows that break no applicable rule; with no rule, keep everything."""
    return df.filter(~any_violation(df, rules))


def dedupe_keep_first(df: DataFrame, columns: list[str] | None = None,
                      order_col: str = ORDINAL) -> DataFrame:
    """One row per set of identical rows (NULL equal to NULL).

    With an ordinal column the kept row carries the smallest ordinal of its
    set, i.e. it is the first occurrence in input order.
    """
    cols = data_columns(df) if columns is None else columns
    if order_col in df.columns:
        firsts = df.groupBy(*cols).agg(F.min(order_col).alias(order_col))
        return firsts.select(order_col, *cols)
    return df.dropDuplicates(cols)


def cleanse(df: DataFrame, policy: str = "pipeline", rules: list[Rule] | None = None) -> DataFrame:
    """Apply one of the three cleansing policies (see the module docstring)."""
    if policy == "pipeline":
        return dedupe_keep_first(drop_incomplete(df))
    if policy == "nulls_only":
        return drop_incomplete(df)
    if policy == "audited":
        return drop_violations(drop_missing_required(dedupe_keep_first(df)), rules)
    raise ValueError(f"unknown cleansing policy: {policy!r}")


def audited_cleanse(df: DataFrame, rules: list[Rule] | None = None, distinct: bool = False) -> DataFrame:
    """The ``audited`` policy. With ``distinct``, the rows are known to hold no
    repeats (as those of ``quality_report.grouped_rows``), so none are looked for."""
    if distinct:
        return drop_violations(drop_missing_required(df), rules)
    return cleanse(df, "audited", rules)


def cleansing_audit(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """What the audited cleansing removes at each step, in one aggregation pass.

    Rows are grouped on every data column with their copy count; each
    distinct row then contributes its extra copies to ``duplicates_removed``
    and itself to the first later step that removes it.
    """
    cols = data_columns(df)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    missing = ~required_present(groups)
    violates = any_violation(groups, rules)
    totals = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("starting_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.count_if(missing).cast("bigint").alias("null_rows_removed"),
        F.count_if(~missing & violates).cast("bigint").alias("anomaly_rows_removed"),
        F.count_if(~missing & ~violates).cast("bigint").alias("final_rows"),
    )
    removed = F.col("starting_rows") - F.col("final_rows")
    # Percentages in hundredths of a percent, exact; 0 removed on empty input.
    removed_bp = F.coalesce(half_away_quotient(removed * F.lit(10000), F.col("starting_rows")),
                            F.lit(0).cast("decimal(38,0)"))
    return totals.select(
        "starting_rows", "duplicates_removed", "null_rows_removed", "anomaly_rows_removed",
        "final_rows",
        removed.cast("bigint").alias("total_rows_removed"),
        (removed_bp.cast("double") / 100).alias("pct_rows_removed"),
        ((F.lit(10000) - removed_bp).cast("double") / 100).alias("pct_rows_retained"),
    )
