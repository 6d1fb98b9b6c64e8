"""Typed trip rows from the CSV-exported feed, with a quarantine for bad rows.

Every field arrives as text. A field is trimmed of surrounding white space;
NULL, empty text and the text ``NaN`` are missing values. Otherwise it must
match a strict pattern for its type before it is cast, so spreadsheet
artefacts ('1,234.50', 'n/a', full-width digits, impossible dates) do not
slip through a lenient cast. A row with any unparseable field is rejected
whole and kept, raw, with the name of its first failing column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schema import ORDINAL, TRIP_COLUMNS
from tripmart.sources.parquet import read_table

# The split offsets (one row per file split) are broadcast when the input has
# at most this many files; otherwise they are joined with a shuffle.
MAX_BROADCAST_TEXT_FILES = 10_000

# Accepted text forms, one per target type (ASCII digits only).
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
FLAG_TEXT = r"^[YyNn]$"

# Text that stands for a missing value after trimming.
MISSING_TEXT = ["", "NaN"]

REJECT_COLUMN = "_failed_column"


def _trimmed(name: str) -> Column:
    return F.regexp_replace(F.col(name).cast("string"), r"^\s+|\s+$", "")


def _parse(name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """(parsed value, field is acceptable) for one text column."""
    text = _trimmed(name)
    missing = F.col(name).isNull() | text.isin(MISSING_TEXT)
    if isinstance(dtype, T.LongType):
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    elif isinstance(dtype, T.TimestampNTZType):
        value = F.when(text.rlike(TIMESTAMP_TEXT),
                       F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))
    else:
        value = F.when(text.rlike(FLAG_TEXT), F.upper(text))
    parsed = F.when(missing, F.lit(None).cast(dtype)).otherwise(value.cast(dtype))
    return parsed, missing | value.isNotNull()


def parse_trip_text(df: DataFrame, columns: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Add the parsed columns and the first failing column (NULL when the row parses).

    Returns the raw text columns, ``_failed_column``, and ``_p_<name>`` for
    each parsed value; use ``accepted_rows`` / ``rejected_rows`` to split.
    """
    columns = columns or TRIP_COLUMNS
    parsed, oks = {}, []
    for name, dtype in columns:
        if name not in df.columns:
            continue
        value, ok = _parse(name, dtype)
        parsed[f"_p_{name}"] = value
        oks.append((name, ok))
    first_bad = F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in oks], F.lit(None).cast("string"))
    return df.withColumns(parsed).withColumn(REJECT_COLUMN, first_bad)


def accepted_rows(parsed: DataFrame, columns: list[tuple[str, T.DataType]] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    columns = columns or TRIP_COLUMNS
    present = [n for n, _ in columns if f"_p_{n}" in parsed.columns]
    extra = [F.col(k) for k in (keep or [])]
    return parsed.filter(F.col(REJECT_COLUMN).isNull()).select(
        *extra, *[F.col(f"_p_{n}").alias(n) for n in present]
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    raw = [c for c in parsed.columns if not c.startswith("_p_") and c != REJECT_COLUMN]
    return parsed.filter(F.col(REJECT_COLUMN).isNotNull()).select(*raw, REJECT_COLUMN)


def with_text_ordinal(df: DataFrame, name: str = ORDINAL) -> DataFrame:
    """Gap-free input-order ordinal for a freshly read CSV frame.

    CSV has no row index. Each file split is read in order by one task, so
    within a split ``monotonically_increasing_id`` grows with the row
    position; splits are ordered by (file path, byte offset). The splits'
    row counts (one row per split) give each split's offset.
    """
    cols = df.columns
    scan = df.select(*cols, F.input_file_name().alias("_file"),
                     F.input_file_block_start().alias("_blk"),
                     F.monotonically_increasing_id().alias("_mid"))
    splits = scan.groupBy("_file", "_blk").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_blk", "_m0",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if len(df.inputFiles()) <= MAX_BROADCAST_TEXT_FILES:
        offsets = F.broadcast(offsets)
    joined = scan.join(offsets, ["_file", "_blk"])
    return joined.select((F.col("_off") + F.col("_mid") - F.col("_m0")).cast("bigint").alias(name), *cols)


def read_trip_text(spark: SparkSession, path: str, ordinal: bool = False) -> DataFrame:
    """The feed as text: Parquet of strings, or CSV with a header read without
    type inference (every column a string, empty fields NULL); optionally with
    the input-order ordinal first."""
    if path.rstrip("/").endswith(".parquet"):
        df = read_table(spark, path, ordinal=ordinal)
        return df.select(*[F.col(c) if c == ORDINAL else F.col(c).cast("string") for c in df.columns])
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return with_text_ordinal(df) if ordinal else df
