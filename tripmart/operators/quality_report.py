"""The data-quality report from one grouped pass over the input.

The input is grouped once on every data column, keeping each distinct row's
copy count and first ordinal. That table holds everything the report needs:

* shape and rule violations are copy-weighted sums over it;
* duplicates are the copies beyond the first;
* the audited cleansing keeps distinct rows that have their required fields
  and break no rule, so the audit and the cleaned rows come from it too;
* the column profile (NULL counts weighted by copies, distinct values,
  first non-NULL value by ordinal) as well.

The caller materialises the grouped table once, so the raw input is read a
single time and shuffled a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rounding import half_away_quotient, ratio_rounded
from tripmart.operators.cleansing import Rule, any_violation, data_columns, required_present, rule_flags
from tripmart.schema import ORDINAL

COPIES = "_copies"

CLEANSING_MEASURES = ["starting_rows", "duplicates_removed", "null_rows_removed",
                      "anomaly_rows_removed", "final_rows", "total_rows_removed",
                      "pct_rows_removed", "pct_rows_retained"]


def grouped_rows(df: DataFrame, order_col: str = ORDINAL) -> DataFrame:
    """Distinct rows with their copy count (and first ordinal when present)."""
    cols = data_columns(df)
    aggs = [F.count(F.lit(1)).alias(COPIES)]
    if order_col in df.columns:
        aggs.append(F.min(order_col).alias(order_col))
    return df.groupBy(*cols).agg(*aggs)


def _pct(part: Column, whole: Column, places: int) -> Column:
    return F.coalesce(ratio_rounded(part, whole, places=places, factor=100), F.lit(0.0))


def report_measures(groups: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row with every measure of the report (flat columns)."""
    flags = rule_flags(groups, rules)
    missing = ~required_present(groups)
    bad = any_violation(groups, rules)
    c = F.col(COPIES)
    agg = groups.agg(
        F.coalesce(F.sum(c), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(c - 1), F.lit(0)).alias("dups"),
        F.count_if(missing).alias("null_rows"),
        F.count_if(~missing & bad).alias("anomaly_rows"),
        F.count_if(~missing & ~bad).alias("final_rows"),
        *[F.coalesce(F.sum(F.when(flag, c)), F.lit(0)).alias(f"v_{name}")
          for name, flag in flags.items()],
    )
    removed = F.col("rows") - F.col("final_rows")
    removed_bp = F.coalesce(half_away_quotient(removed * F.lit(10000), F.col("rows")),
                            F.lit(0).cast("decimal(38,0)"))
    n_cols = len(data_columns(groups))
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(n_cols).cast("bigint").alias("columns"),
        F.col("dups").cast("bigint").alias("exact_duplicate_rows"),
        _pct(F.col("dups"), F.col("rows"), 3).alias("exact_duplicate_pct"),
        *[e for name in flags for e in (
            F.col(f"v_{name}").cast("bigint").alias(f"{name}__violation_count"),
            _pct(F.col(f"v_{name}"), F.col("rows"), 3).alias(f"{name}__violation_pct"),
        )],
        F.col("rows").cast("bigint").alias("starting_rows"),
        F.col("dups").cast("bigint").alias("duplicates_removed"),
        F.col("null_rows").cast("bigint").alias("null_rows_removed"),
        F.col("anomaly_rows").cast("bigint").alias("anomaly_rows_removed"),
        F.col("final_rows").cast("bigint").alias("final_rows"),
        removed.cast("bigint").alias("total_rows_removed"),
        (removed_bp.cast("double") / 100).alias("pct_rows_removed"),
        ((F.lit(10000) - removed_bp).cast("double") / 100).alias("pct_rows_retained"),
    )


def report_rows(measures: DataFrame, rule_names: list[str]) -> DataFrame:
    """The report as (section, measure, value) rows."""
    entries = [("shape", "rows", "rows"), ("shape", "columns", "columns"),
               ("duplicates", "exact_duplicate_rows", "exact_duplicate_rows"),
               ("duplicates", "exact_duplicate_pct", "exact_duplicate_pct")]
    for name in rule_names:
        entries += [(name, "violation_count", f"{name}__violation_count"),
                    (name, "violation_pct", f"{name}__violation_pct")]
    entries += [("cleansing", m, m) for m in CLEANSING_MEASURES]
    return measures.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("section"), F.lit(m).alias("measure"),
                 F.col(col).cast("double").alias("value"))
        for s, m, col in entries
    ])))


def report_document(measures: DataFrame, rule_names: list[str], source: str) -> DataFrame:
    """The report as one nested row: source, shape, duplicates,
    business_rule_violations and cleansing_summary."""
    return measures.select(
        F.lit(source).alias("source"),
        F.struct("rows", "columns").alias("shape"),
        F.struct("exact_duplicate_rows", "exact_duplicate_pct").alias("duplicates"),
        F.struct(*[F.struct(F.col(f"{n}__violation_count").alias("violation_count"),
                            F.col(f"{n}__violation_pct").alias("violation_pct")).alias(n)
                   for n in rule_names]).alias("business_rule_violations"),
        F.struct(*CLEANSING_MEASURES).alias("cleansing_summary"),
    )


def cleaned_from_groups(groups: DataFrame, rules: list[Rule] | None = None,
                        order_col: str = ORDINAL) -> DataFrame:
    """The audited cleansing's output rows (one per distinct surviving row)."""
    keep = required_present(groups) & ~any_violation(groups, rules)
    cols = data_columns(groups)
    lead = [order_col] if order_col in groups.columns else []
    return groups.filter(keep).select(*lead, *cols)


def profile_from_groups(groups: DataFrame, order_col: str = ORDINAL) -> DataFrame:
    """Column profile of the original rows, computed from the grouped table.

    Distinct counts are their own aggregation (see ``profiling.column_profile``).
    """
    fields = [f for f in groups.schema.fields if not f.name.startswith("_")]
    c = F.col(COPIES)
    aggs = [F.coalesce(F.sum(c), F.lit(0)).alias("_rows")]
    for i, f in enumerate(fields):
        v = F.col(f.name)
        aggs.append(F.coalesce(F.sum(F.when(v.isNull(), c)), F.lit(0)).alias(f"z{i}"))
        if order_col in groups.columns:
            aggs.append(F.min_by(v, F.when(v.isNotNull(), F.col(order_col))).alias(f"s{i}"))
        else:
            aggs.append(F.first(v, ignorenulls=True).alias(f"s{i}"))
    per_column = groups.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f"z{i}").cast("bigint").alias("null_count"),
                 ratio_rounded(F.col(f"z{i}"), F.col("_rows"), places=2, factor=100).alias("null_pct"),
                 F.col(f"s{i}").cast("string").alias("sample_value"))
        for i, f in enumerate(fields)
    ])))
    distinct = groups.agg(*[F.count_distinct(F.col(f.name)).alias(f"u{i}")
                            for i, f in enumerate(fields)]).select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"u{i}").cast("bigint").alias("unique_count"))
        for i, f in enumerate(fields)
    ])))
    joined = per_column.join(F.broadcast(distinct), "column_name")
    return joined.orderBy("_pos").select(
        "column_name", "dtype", "null_count", "null_pct", "unique_count", "sample_value"
    )
