"""Sinks: Parquet and CSV writes that replace their target, one-file reports,
and publishing named tables.

Every write uses mode ``overwrite``, so a rerun replaces the earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Exported text comes back as it was: quotes are doubled, outer white space stays.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
MISSING_FIELD = "\x00"  # what the reader takes an unquoted empty field for, so that quoted empty text stays text
CSV_FILE_ROWS = 500_000  # of one exported file, at most: each file is read back by one task


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing it (optionally partitioned)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting its lineage."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header and no index column, replacing ``path``.

    Timestamps are written as text 'YYYY-MM-DD HH:MM:SS' with the fraction
    of a second only when there is one, so microseconds survive; NULL is an
    empty field, empty text a quoted one. Long partitions are written as
    several files.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.col(f.name).cast("timestamp_ntz").cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    writer = df.select(*cols).write.mode("overwrite").options(**CSV_TEXT)
    writer.option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)


def read_csv_typed(spark: SparkSession, path: str,
                   columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Read an exported CSV as text and cast each column to its type.

    Quoted fields may hold line breaks, so each file is read by one task;
    ``export_csv`` bounds the rows of a file.
    """
    text = spark.read.options(**CSV_TEXT, multiLine=True, nullValue=MISSING_FIELD, emptyValue="").csv(path)
    return text.select(*[F.col(n).cast(t).alias(n) for n, t in columns if n in text.columns])


def write_small_csv(df: DataFrame, path: str) -> None:
    """One headed CSV file for a small result (a profile has one row per column)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """A one-row result as a single JSON document (one file, one line)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str,
                   location: str | None = None, order: list[str] | None = None) -> DataFrame:
    """Replace each named table in ``namespace`` in turn and report row counts.

    Tables are written one after another; a failed write stops the run and
    the tables already written stay replaced. With ``location`` each table is
    stored at ``location/<name>``, otherwise in the warehouse. Row counts are
    read back from the written tables.
    """
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    counts = []
    for name in order or list(tables):
        qualified = f"`{namespace}`.`{name}`"
        writer = tables[name].write.mode("overwrite").format("parquet")
        if location:
            writer = writer.option("path", f"{location}/{name}")
        writer.saveAsTable(qualified)
        counts.append((name, spark.table(qualified).count()))
    # One row per published table.
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
