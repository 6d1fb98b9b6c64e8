"""Incremental star maintenance: append fact rows, add dimension rows, never renumber.

State lives in Parquet folders under one root, each partitioned by batch
number (``<root>/<table>/batch=<n>``):

* ``seen``: the distinct cleansed rows first seen in each batch, so a row
  identical to any earlier row is dropped even when it came in another file;
* ``codes``: each batch's combinations of payment, vendor and rate codes with
  their first ordinals, from which those three dimensions are built;
* ``payment_dim`` ... ``rate_dim``: dimension rows added by each batch;
* ``keys``: the highest key of each dimension after each batch;
* ``fact_table``: fact rows added by each batch;
* ``quality``: each batch's anomaly counts, for the running spot check;
* ``quality_current``: the spot check over everything loaded so far,
  replaced after every batch for dashboards to read.

Batch ``n`` reads only state from batches below ``n`` and overwrites its own
partitions, so replaying a batch after a failure gives the same result and
never duplicates rows.

The two tables that grow with the data, ``seen`` and ``datetime_dim``, are
also partitioned by pickup date. Identical rows share a pickup date, so a
batch compares itself only with the history of the dates it contains, not
with the whole history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.rounding import ratio_rounded
from tripmart.operators.cleansing import cleanse, data_columns
from tripmart.operators.dimensional import DIMENSION_SPECS, SMALL_DIMENSION_ROWS, build_dimension, fact_table
from tripmart.schema import ORDINAL
from tripmart.session import int_setting
from tripmart.sources.parquet import FILE_SHIFT

PICKUP = "tpep_pickup_datetime"
DATE_PART = "pickup_date"
# State tables partitioned by pickup date as well as by batch.
BY_DATE = {"seen", "datetime_dim"}

DIMENSIONS = ["payment_dim", "datetime_dim", "location_dim", "vendor_dim", "rate_dim"]
# Dimensions of a few codes, whose first rows are found in one pass.
CODE_DIMENSIONS = ["payment_dim", "vendor_dim", "rate_dim"]

QUALITY_COUNTS = ["total_rows", "negative_fare_count", "zero_distance_count",
                  "missing_or_zero_passengers", "inconsistent_totals", "anomalous_rows"]


class IncrementalStar:
    """The star kept under ``root`` and extended one batch at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{table}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _before(self, table: str, batch: int, dates: list | None = None) -> DataFrame | None:
        """State of ``table`` from batches before ``batch`` (only the given
        pickup dates for date-partitioned tables)."""
        df = self._read(table)
        if df is None:
            return None
        df = df.filter(F.col("batch") < batch)
        if table in BY_DATE and dates is not None:
            df = df.filter(F.col(DATE_PART).isin(dates))
        return df.drop("batch", DATE_PART)

    def _write(self, df: DataFrame, table: str, batch: int) -> DataFrame:
        path = f"{self.root}/{table}/batch={batch}"
        if table in BY_DATE:
            dated = df.withColumn(DATE_PART, F.to_date(PICKUP))
            dated.write.mode("overwrite").partitionBy(DATE_PART).parquet(path)
            # With the schema given, a batch that wrote no rows reads back empty.
            return self.spark.read.schema(dated.schema).parquet(path).drop(DATE_PART)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _top_keys(self, batch: int) -> dict[str, int]:
        """The highest key of each dimension before ``batch``; none before the first batch."""
        keys = self._before("keys", batch)
        if keys is None:
            return {}
        return {name: top for name, top in keys.groupBy("dimension").agg(F.max("max_key")).collect()}

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Fold one batch of raw trip rows in. Their ordinals tell the file too (see
        ``with_file_ordinal``), so that location ids are numbered file by file."""
        cleansed = cleanse(rows, "pipeline")
        before = self._top_keys(batch)
        # The batch's pickup dates, at most one row per calendar day, tell which history to read.
        # The first batch has none, so its rows aren't read for them.
        dates = [r[0] for r in cleansed.select(F.to_date(PICKUP)).distinct().collect()] if before else None
        seen = self._before("seen", batch, dates)
        if seen is not None:
            cols = data_columns(cleansed)
            cleansed = cleansed.join(seen.select(*cols), cols, "left_anti")
        new_rows = self._write(cleansed, "seen", batch)
        codes = new_rows.groupBy(*[DIMENSION_SPECS[name][1] for name in CODE_DIMENSIONS])
        codes = self._write(codes.agg(F.min(ORDINAL).alias(ORDINAL)), "codes", batch)

        dims: dict[str, DataFrame] = {}
        small: set[str] = set()
        limit = int_setting(self.spark, "broadcastDimensionRows", SMALL_DIMENSION_ROWS)
        tops = []
        for name in DIMENSIONS:
            existing = self._before(name, batch, dates)
            start = 1 + before.get(name, 0)
            firsts = codes if name in CODE_DIMENSIONS else new_rows
            added = self._write(build_dimension(firsts, name, start, existing, file_shift=FILE_SHIFT), name, batch)
            n_added = added.count()
            tops.append((name, start - 1 + n_added))
            dims[name] = added if existing is None else existing.unionByName(added)
            if n_added + (0 if existing is None else existing.count()) <= limit:
                small.add(name)
        self._write(self.spark.createDataFrame(tops, "dimension string, max_key bigint"), "keys", batch)
        fact = self._write(fact_table(new_rows, dims, small), "fact_table", batch)
        self._write(batch_quality_counts(fact), "quality", batch)
        upto = self._read("quality").filter(F.col("batch") <= batch)
        quality_from_counts(upto).write.mode("overwrite").parquet(f"{self.root}/quality_current")

    def dimension(self, name: str) -> DataFrame:
        df = self._read(name)
        return df.drop("batch", DATE_PART) if df is not None else None

    def fact(self) -> DataFrame:
        return self._read("fact_table").drop("batch")

    def quality(self) -> DataFrame:
        """The spot check over every fact row loaded so far."""
        return quality_from_counts(self._read("quality"))


def batch_quality_counts(fact: DataFrame) -> DataFrame:
    """One row of anomaly counts over the given fact rows."""
    neg = F.col("fare_amount") < 0
    nodist = F.col("trip_distance") <= 0
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(neg).alias("negative_fare_count"),
        F.count_if(nodist).alias("zero_distance_count"),
        F.count_if((F.col("passenger_count") == 0) | F.col("passenger_count").isNull())
        .alias("missing_or_zero_passengers"),
        F.count_if(F.col("total_amount") < F.col("fare_amount")).alias("inconsistent_totals"),
        F.count_if(neg | nodist).alias("anomalous_rows"),
    )


def quality_from_counts(counts: DataFrame) -> DataFrame:
    """Sum per-batch counts into the fact spot check."""
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_COUNTS])
    return totals.select(
        *QUALITY_COUNTS[:-1],
        ratio_rounded("anomalous_rows", "total_rows", places=3, factor=100).alias("pct_anomalous_rows"),
    )


__all__ = ["IncrementalStar", "batch_quality_counts", "quality_from_counts"]
