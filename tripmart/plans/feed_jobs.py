"""One star from a month that comes partly as Parquet and partly as CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleansing import cleanse, drop_incomplete
from tripmart.plans.report_jobs import ingest_trip_text
from tripmart.plans.star import star_from_cleansed, write_star
from tripmart.schema import ORDINAL, TRIP_COLUMN_NAMES
from tripmart.session import lasting_path, scratch_path
from tripmart.sources.parquet import read_table, read_trips, table_path, trips_path
from tripmart.sources.sinks import materialize, write_parquet


def load_feeds(spark: SparkSession, trips: DataFrame, text: DataFrame, target: str) -> DataFrame:
    """Build one star from typed ``trips`` and, behind them in input order, text rows; return its fact.

    Writes the six tables, ``quarantine`` (rejected text rows as they came) and
    ``feed_report`` under ``target``, replacing what is there. The report tells
    for each feed how many rows were rejected, incomplete, repeated and loaded,
    which together are its input rows.
    """
    work = scratch_path(spark, "feeds")
    parsed = ingest_trip_text(spark, text, f"{target}/quarantine", keep=[ORDINAL])
    last = trips.agg(F.max(ORDINAL)).first()[0]
    start = 0 if last is None else last + 1
    rows = trips.select(ORDINAL, *TRIP_COLUMN_NAMES).unionByName(
        parsed.accepted.withColumn(ORDINAL, F.col(ORDINAL) + F.lit(start)))
    feed = F.when(F.col(ORDINAL) < start, "trips").otherwise("trip_text").alias("feed")
    cleansed = materialize(spark, cleanse(rows).select("*", feed), f"{work}/cleansed")
    star = star_from_cleansed(spark, cleansed, work, write_fact=True, carry=("feed",))
    write_star(star, target)

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(feed).agg(F.count(F.lit(1)).alias(name))

    feeds = spark.createDataFrame([("trips",), ("trip_text",)], "feed string")
    rejected = parsed.counts.select(F.lit("trip_text").alias("feed"), "rejected_rows")
    report = feeds.join(rejected, "feed", "left").join(counted(rows, "read"), "feed", "left").join(
        counted(drop_incomplete(rows), "complete"), "feed", "left").join(
        counted(cleansed, "loaded_rows"), "feed", "left").na.fill(0)
    write_parquet(report.select(
        "feed", (F.col("rejected_rows") + F.col("read")).alias("input_rows"), "rejected_rows",
        (F.col("read") - F.col("complete")).alias("incomplete_rows"),
        (F.col("complete") - F.col("loaded_rows")).alias("repeated_rows"), "loaded_rows"), f"{target}/feed_report")
    return spark.read.parquet(f"{target}/fact_table")


def combined_feed_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The fact over the folder's trips and its CSV-exported feed, with the feed of every row."""
    return load_feeds(spark, read_trips(spark, trips_path(folder)),
                      read_table(spark, table_path(folder, "trip_text"), ordinal=True),
                      target or lasting_path(spark, "combined_feeds"))
