"""Ingest, cleansing and profiling jobs over a folder of tables.

Each job takes a session and the folder holding ``<name>.parquet`` tables
and returns a DataFrame. The generic jobs (profiles, duplicate checks,
audits) run unchanged on any table, such as ``lineitem`` or ``events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import cleansing, profiling
from tripmart.schema import ORDINAL
from tripmart.session import scratch_path
from tripmart.sources.parquet import read_table, read_trips, table_path, trips_path


def _trips(spark: SparkSession, folder: str, ordinal: bool = False) -> DataFrame:
    return read_trips(spark, trips_path(folder), ordinal=ordinal)


def _table(spark: SparkSession, folder: str, name: str, ordinal: bool = False) -> DataFrame:
    return read_table(spark, table_path(folder, name), ordinal=ordinal)


def trip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip row with its input-order ordinal, NaN read as NULL."""
    return _trips(spark, folder, ordinal=True)


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.drop_incomplete(_trips(spark, folder))


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First occurrence of each set of identical rows, with its ordinal."""
    return cleansing.dedupe_keep_first(_trips(spark, folder, ordinal=True))


def drop_missing_required(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.drop_missing_required(_trips(spark, folder))


def flag_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    trips = _trips(spark, folder, ordinal=True)
    flags = cleansing.rule_flags(trips)
    return trips.select(ORDINAL, *[flag.alias(name) for name, flag in flags.items()])


def drop_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.drop_violations(_trips(spark, folder))


def audited_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.audited_cleanse(_trips(spark, folder))


def cleansing_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.cleansing_audit(_trips(spark, folder))


def events_cleansing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audited cleansing's accounting on ``events``, where no trip rule applies."""
    return cleansing.cleansing_audit(_table(spark, folder, "events"))


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_summary(_trips(spark, folder))


def lineitem_duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_summary(_table(spark, folder, "lineitem"))


def violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.violation_summary(_trips(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_shape(_trips(spark, folder))


def schema_info(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_info(_trips(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(_trips(spark, folder))


def summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.summary_statistics(spark, _trips(spark, folder),
                                        scratch_path(spark, "trip_quantiles"))


def lineitem_summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.summary_statistics(spark, _table(spark, folder, "lineitem"),
                                        scratch_path(spark, "lineitem_quantiles"))


def approx_summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_summary_statistics(_trips(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_trips(spark, folder, ordinal=True))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_column_profile(_trips(spark, folder))


def lineitem_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_table(spark, folder, "lineitem", ordinal=True))


def events_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_table(spark, folder, "events", ordinal=True))


def documents_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_table(spark, folder, "documents", ordinal=True))


def payment_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each payment code among complete trip rows, largest first."""
    complete = cleansing.drop_incomplete(_trips(spark, folder))
    return profiling.value_counts(complete, "payment_type").select(
        F.col("payment_type").cast("bigint"), F.col("count").cast("bigint")
    )


def first_rows_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` complete trip rows in input order (a top-n, not a full sort)."""
    complete = cleansing.drop_incomplete(_trips(spark, folder, ordinal=True))
    return complete.orderBy(ORDINAL).limit(n).drop(ORDINAL)


def violations_by_vendor_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip rows and rule breakers per meter vendor and pickup zone."""
    return profiling.violations_by_group(_trips(spark, folder), ["VendorID", "PULocationID"])


def trip_duration_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip rows per duration band (negative, zero, under a minute, up to an
    hour, up to a day, over a day, missing) and their share."""
    return profiling.duration_bands(_trips(spark, folder))
