"""Generic table profiling: shape, schema, missing values, statistics, column profiles.

Everything here works on any table; nothing assumes trip columns. Each
measure family is one aggregation over the table (a single scan), then
unpivoted to one row per column.

Exact quartiles are computed without gathering a column's values in one
task (which is what Spark's exact ``percentile`` aggregate does): values are
first reduced to (column, value, count) with a map-side combine, then
range-partitioned, and each partition's running counts are offset by the
counts of the partitions before it, giving every distinct value its exact
rank interval.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.rounding import ratio_rounded
from tripmart.operators.cleansing import data_columns, rule_flags
from tripmart.schema import ORDINAL

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)

QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and not f.name.startswith("_")]


def _rows_of_structs(df: DataFrame, structs: list[Column]) -> DataFrame:
    """One output row per struct (an unpivot of a one-row aggregate)."""
    return df.select(F.inline(F.array(*structs)))


def _all_present(cols: list[str]) -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in cols], F.lit(True))


def table_shape(df: DataFrame) -> DataFrame:
    """Rows, data columns and cells, as read ('raw') and after removing
    incomplete rows ('complete'), in one pass."""
    cols = data_columns(df)
    n_cols = len(cols)
    agg = df.agg(F.count(F.lit(1)).alias("raw"), F.count_if(_all_present(cols)).alias("complete"))
    return _rows_of_structs(agg, [
        F.struct(F.lit(stage).alias("stage"), F.col(stage).cast("bigint").alias("row_count"),
                 F.lit(n_cols).cast("bigint").alias("column_count"),
                 (F.col(stage) * F.lit(n_cols)).cast("bigint").alias("cell_count"))
        for stage in ("raw", "complete")
    ])


def schema_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and non-null count of every data column."""
    fields = [f for f in df.schema.fields if not f.name.startswith("_")]
    agg = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    return _rows_of_structs(agg, [
        F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("non_null_count"))
        for i, f in enumerate(fields)
    ])


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count per column as read ('raw') and among complete rows ('complete')."""
    cols = data_columns(df)
    complete = _all_present(cols)
    agg = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"r{i}") for i, c in enumerate(cols)],
        *[F.count_if(complete & F.col(c).isNull()).alias(f"k{i}") for i, c in enumerate(cols)],
    )
    structs = []
    for stage, prefix in (("raw", "r"), ("complete", "k")):
        structs += [
            F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"),
                     F.col(f"{prefix}{i}").cast("bigint").alias("null_count"))
            for i, c in enumerate(cols)
        ]
    return _rows_of_structs(agg, structs)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value, largest first, then by value."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(column).asc()))


def _basic_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    agg = df.agg(*[
        e for i, c in enumerate(cols) for e in (
            F.count(F.col(c)).alias(f"n{i}"),
            F.avg(F.col(c).cast("double")).alias(f"m{i}"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}"),
            F.min(F.col(c).cast("double")).alias(f"lo{i}"),
            F.max(F.col(c).cast("double")).alias(f"hi{i}"),
        )
    ])
    return _rows_of_structs(agg, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
                 F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("std"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)
    ])


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, v) for every non-NULL numeric value, as doubles."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("p")
    return df.select(pairs).select("p.*").filter(F.col("v").isNotNull())


def exact_quantiles(spark: SparkSession, df: DataFrame, cols: list[str], workdir: str,
                    probs: tuple[float, ...] = QUARTILES, partitions: int | None = None) -> DataFrame:
    """Exact p-quantiles with linear interpolation at 0-based position p*(n-1).

    Returns one row per column: column_name and q0, q1, ... for ``probs``.
    The distinct (column, value, count) table is range-partitioned and
    written under ``workdir`` so partition numbers are fixed; each
    partition's values then get their global rank interval from the counts
    of the partitions before them.
    """
    counts = _long_values(df, cols).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(max(n_parts, 1), "column_name", "v") \
        .withColumn("pid", F.spark_partition_id())
    ranged.write.mode("overwrite").parquet(workdir)
    ranged = spark.read.parquet(workdir)

    part_totals = ranged.groupBy("column_name", "pid").agg(F.sum("cnt").alias("_pt"))
    before_part = Window.partitionBy("column_name").orderBy("pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "column_name", "pid",
        F.coalesce(F.sum("_pt").over(before_part), F.lit(0)).alias("_base"),
        F.sum("_pt").over(Window.partitionBy("column_name")).alias("_n"),
    )
    within = Window.partitionBy("column_name", "pid").orderBy("v") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.join(F.broadcast(offsets), ["column_name", "pid"]).withColumn(
        "_lo", F.col("_base") + F.coalesce(F.sum("cnt").over(within), F.lit(0))
    )  # values of this row occupy ranks [_lo, _lo + cnt)

    picks = []
    for j, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(p)
        for side, idx in (("a", F.floor(pos)), ("b", F.ceil(pos))):
            hit = (F.col("_lo") <= idx) & (idx < F.col("_lo") + F.col("cnt"))
            picks.append(F.max(F.when(hit, F.col("v"))).alias(f"{side}{j}"))
    chosen = ranked.groupBy("column_name").agg(F.first("_n").alias("_n"), *picks)
    out = [F.col("column_name")]
    for j, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(p)
        frac = pos - F.floor(pos)
        out.append((F.col(f"a{j}") + (F.col(f"b{j}") - F.col(f"a{j}")) * frac).alias(f"q{j}"))
    return chosen.select(*out)


def summary_statistics(spark: SparkSession, df: DataFrame, workdir: str,
                       cols: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    cols = numeric_columns(df) if cols is None else cols
    basic = _basic_stats(df, cols)
    quart = exact_quantiles(spark, df, cols, workdir)
    joined = basic.join(quart, "column_name", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return joined.select(
        "column_name", "count", "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
    ).orderBy(order)


def approx_summary_statistics(df: DataFrame, cols: list[str] | None = None,
                              accuracy: int = 10_000) -> DataFrame:
    """As ``summary_statistics`` but with bounded-memory approximate quartiles
    (rank error at most 1/accuracy of the count) and no deviation."""
    cols = numeric_columns(df) if cols is None else cols
    agg = df.agg(*[
        e for i, c in enumerate(cols) for e in (
            F.count(F.col(c)).alias(f"n{i}"),
            F.avg(F.col(c).cast("double")).alias(f"m{i}"),
            F.min(F.col(c).cast("double")).alias(f"lo{i}"),
            F.max(F.col(c).cast("double")).alias(f"hi{i}"),
            F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(f"q{i}"),
        )
    ])
    return _rows_of_structs(agg, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
                 F.col(f"m{i}").alias("mean"), F.col(f"lo{i}").alias("min"),
                 F.col(f"hi{i}").alias("max"),
                 F.col(f"q{i}")[0].alias("approx_q25"), F.col(f"q{i}")[1].alias("approx_q50"),
                 F.col(f"q{i}")[2].alias("approx_q75"))
        for i, c in enumerate(cols)
    ])


def _null_pct(nulls: Column, rows: Column) -> Column:
    return ratio_rounded(nulls, rows, places=2, factor=100)


def _hashed_value(field: T.StructField) -> Column:
    """A 64-bit hash standing for a non-NULL value (NULL stays NULL); -0.0 and
    0.0 hash alike because they are the same number."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return F.when(F.col(field.name).isNotNull(), F.xxhash64(c))


def approx_column_measures(df: DataFrame, fields: list[T.StructField], rsd: float) -> DataFrame:
    """(_pos, _rows, null_count, approx_unique_count) per column in one pass.

    Values are hashed and unpivoted to (column position, hash), so each task
    keeps one HyperLogLog++ sketch per column and only the sketches are
    shuffled. A column appears only when the table has rows.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_pos"), _hashed_value(f).alias("_h")) for i, f in enumerate(fields)
    ])).alias("p")
    long = df.select(pairs).select("p.*")
    return long.groupBy("_pos").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_h").isNull()).alias("null_count"),
        F.approx_count_distinct("_h", rsd).cast("double").alias("approx_unique_count"),
    )


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Column profile with exact NULL counts and approximate distinct counts
    (HyperLogLog++, relative standard deviation ``rsd``), in a single pass."""
    fields = [f for f in df.schema.fields if not f.name.startswith("_")]
    # Column metadata: one row per column of the schema.
    meta = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "_pos int, column_name string, dtype string",
    )
    measures = F.broadcast(approx_column_measures(df, fields, rsd))
    joined = meta.join(measures, "_pos", "left")
    return joined.orderBy("_pos").select(
        "column_name", "dtype",
        F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
        _null_pct(F.col("null_count"), F.col("_rows")).alias("null_pct"),
        F.coalesce(F.col("approx_unique_count"), F.lit(0.0)).alias("approx_unique_count"),
    )


def column_profile(df: DataFrame, approximate: bool = False, rsd: float = 0.01,
                   order_col: str = ORDINAL) -> DataFrame:
    """Per data column: Spark type, NULL count and share, distinct non-NULL values
    and the first non-NULL value in input order (as text).

    With ``approximate``, see ``approx_column_profile``.

    Exact distinct counts run as their own aggregation: mixed with the other
    measures, Spark's distinct rewrite would copy every other measure's inputs
    once per column.
    """
    if approximate:
        return approx_column_profile(df, rsd)
    fields = [f for f in df.schema.fields if not f.name.startswith("_")]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        if order_col in df.columns:
            aggs.append(F.min_by(c, F.when(c.isNotNull(), F.col(order_col))).alias(f"s{i}"))
        else:
            aggs.append(F.first(c, ignorenulls=True).alias(f"s{i}"))
    measures = df.agg(*aggs)
    structs = []
    for i, f in enumerate(fields):
        parts = [F.lit(i).alias("_pos"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f"z{i}").cast("bigint").alias("null_count"),
                 _null_pct(F.col(f"z{i}"), F.col("_rows")).alias("null_pct"),
                 F.col(f"s{i}").cast("string").alias("sample_value")]
        structs.append(F.struct(*parts))
    per_column = _rows_of_structs(measures, structs)
    distinct = _rows_of_structs(
        df.agg(*[F.count_distinct(F.col(f.name)).alias(f"u{i}") for i, f in enumerate(fields)]),
        [F.struct(F.lit(f.name).alias("column_name"), F.col(f"u{i}").cast("bigint").alias("unique_count"))
         for i, f in enumerate(fields)],
    )
    # Both sides hold one row per column.
    joined = per_column.join(F.broadcast(distinct), "column_name")
    return joined.orderBy("_pos").select(
        "column_name", "dtype", "null_count", "null_pct", "unique_count", "sample_value"
    )


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Copies beyond the first of each set of identical rows, and their share (3 places)."""
    cols = data_columns(df)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    agg = groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_rows"),
                     F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("_dups"))
    return agg.select(
        F.col("_dups").cast("bigint").alias("exact_duplicate_rows"),
        F.coalesce(ratio_rounded("_dups", "_rows", places=3, factor=100), F.lit(0.0))
        .alias("exact_duplicate_pct"),
    )


def violation_summary(df: DataFrame, rules=None) -> DataFrame:
    """Rows breaking each applicable rule and their share of all rows (3 places)."""
    flags = rule_flags(df, rules)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(flag).alias(f"v{i}") for i, flag in enumerate(flags.values())])
    if not flags:
        return agg.select(F.lit(None).cast("string").alias("rule_name"),
                          F.lit(None).cast("bigint").alias("violation_count"),
                          F.lit(None).cast("double").alias("violation_pct")).limit(0)
    return _rows_of_structs(agg, [
        F.struct(F.lit(name).alias("rule_name"), F.col(f"v{i}").cast("bigint").alias("violation_count"),
                 F.coalesce(ratio_rounded(F.col(f"v{i}"), F.col("_rows"), places=3, factor=100),
                            F.lit(0.0)).alias("violation_pct"))
        for i, name in enumerate(flags)
    ])


def violations_by_group(df: DataFrame, keys: list[str], rules=None) -> DataFrame:
    """Rows, rows breaking each applicable rule, and rows breaking any rule,
    per group of ``keys`` (one aggregation with a map-side combine, so a hot
    group is reduced before the shuffle)."""
    flags = rule_flags(df, rules)
    any_bad = reduce(lambda a, b: a | b, list(flags.values()), F.lit(False))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_rows"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
        F.count_if(any_bad).alias("any_violation_rows"),
    )


# Trip duration bands, in report order: (name, lower bound in seconds, upper
# bound in seconds); a band holds lower <= duration < upper, None is open.
DURATION_BANDS = [
    ("negative", None, 0),
    ("zero", 0, 1),
    ("under_1_minute", 1, 60),
    ("1_to_60_minutes", 60, 3600),
    ("1_to_24_hours", 3600, 86400),
    ("over_24_hours", 86400, None),
    ("missing", None, None),
]


def duration_bands(df: DataFrame, start: str = "tpep_pickup_datetime",
                   end: str = "tpep_dropoff_datetime") -> DataFrame:
    """Rows per trip-duration band and their share of all rows (2 places), in
    one aggregation. Durations are whole-second differences of the zone-less
    times; a missing time falls in 'missing'."""
    secs = F.timestamp_diff("SECOND", F.col(start), F.col(end))
    conds = []
    for name, lo, hi in DURATION_BANDS:
        if name == "missing":
            cond = secs.isNull()
        else:
            cond = secs.isNotNull()
            if lo is not None:
                cond = cond & (secs >= lo)
            if hi is not None:
                cond = cond & (secs < hi)
        conds.append((name, cond))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(cond).alias(f"b{i}") for i, (_, cond) in enumerate(conds)])
    return _rows_of_structs(agg, [
        F.struct(F.lit(name).alias("band"), F.col(f"b{i}").cast("bigint").alias("trip_rows"),
                 F.coalesce(ratio_rounded(F.col(f"b{i}"), F.col("_rows"), places=2, factor=100),
                            F.lit(0.0)).alias("share_pct"))
        for i, (name, _) in enumerate(conds)
    ])


__all__ = [
    "approx_column_profile", "approx_summary_statistics", "column_profile", "duration_bands", "duplicate_summary", "exact_quantiles",
    "null_counts", "numeric_columns", "schema_info", "summary_statistics",
    "table_shape", "value_counts", "violation_summary", "violations_by_group",
]
