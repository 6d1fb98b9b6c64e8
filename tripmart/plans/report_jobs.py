"""Quality report, analyst report, CSV ingest and CSV export jobs.

Library functions take explicit input and output paths; the ``(spark,
folder)`` jobs at the bottom run them on ``<folder>/<table>.parquet`` and
write into a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import quality_report as qr
from tripmart.operators.cleansing import applicable_rules, audited_cleanse, data_columns
from tripmart.operators.ordering import sequence_ids
from tripmart.operators.reporting import (
    MAX_BROADCAST_LOOKUP_ROWS,
    lookup_enrich,
    revenue_pivot_long,
    with_pickup_hour,
)
from tripmart.sources.sinks import (
    export_csv,
    materialize,
    read_csv_typed,
    write_json_document,
    write_parquet,
    write_small_csv,
)
from tripmart.schema import ORDINAL, SAMPLE_COLUMNS, TRIP_COLUMN_NAMES, TRIP_COLUMNS
from tripmart.session import int_setting, scratch_path
from tripmart.sources.parquet import read_table, read_trips, table_path, trips_path
from tripmart.sources.text import accepted_rows, parse_trip_text, read_trip_text, rejected_rows, with_text_ordinal


# --------------------------------------------------------------------------- CSV ingest

@dataclass
class IngestResult:
    accepted: DataFrame
    quarantine_path: str
    counts: DataFrame  # one row: input_rows, accepted_rows, rejected_rows


def ingest_trip_text(spark: SparkSession, text: DataFrame, quarantine_path: str,
                     keep: list[str] | None = None) -> IngestResult:
    """Parse text trip rows; write rejected rows (raw text and first failing
    column) to ``quarantine_path``; return the typed accepted rows. The text is
    parsed once, and all results are read from what that wrote."""
    parsed = materialize(spark, parse_trip_text(text), scratch_path(spark, "parsed_text"))
    write_parquet(rejected_rows(parsed), quarantine_path)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("_failed_column").isNull()).alias("accepted_rows"),
        F.count_if(F.col("_failed_column").isNotNull()).alias("rejected_rows"),
    )
    return IngestResult(accepted_rows(parsed, keep=keep), quarantine_path, counts)


# --------------------------------------------------------------------------- quality report

def _source_frame(spark: SparkSession, path: str, quarantine_path: str | None):
    """The report's input: Parquet if the path ends in .parquet, otherwise CSV
    with a header. Trip CSV is parsed strictly (bad rows quarantined); other
    CSV is read with type inference."""
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, ordinal=True), None
    text = read_trip_text(spark, path, ordinal=True)
    if set(TRIP_COLUMN_NAMES) <= set(text.columns):
        result = ingest_trip_text(spark, text, quarantine_path or f"{path}.quarantine", keep=[ORDINAL])
        return result.accepted, result.counts
    return with_text_ordinal(spark.read.option("header", True).option("inferSchema", True).csv(path)), None


def quality_report_over(spark: SparkSession, df: DataFrame, source: str, out_dir: str,
                        workdir: str, extra: DataFrame | None = None) -> DataFrame:
    """Write the profile CSV, the report JSON and the cleaned rows for ``df``
    under ``out_dir``; return the report as (section, measure, value) rows.
    The distinct rows of ``df`` stay at ``workdir/groups``.

    ``extra`` optionally adds an ``ingest`` section (input_rows, rejected_rows).
    """
    groups = materialize(spark, qr.grouped_rows(df), f"{workdir}/groups")
    rule_names = [r.name for r in applicable_rules(groups)]
    # One row, written once and read by both the JSON document and the result.
    measures = materialize(spark, qr.report_measures(groups), f"{workdir}/measures")
    write_small_csv(qr.profile_from_groups(groups), f"{out_dir}/dq_column_profile.csv")
    write_json_document(qr.report_document(measures, rule_names, source), f"{out_dir}/dq_report.json")
    cleaned = qr.cleaned_from_groups(groups)
    write_parquet(cleaned.drop(ORDINAL), f"{out_dir}/cleaned_tripdata.parquet")
    rows = qr.report_rows(measures, rule_names)
    if extra is not None:
        rows = rows.unionByName(extra.select(F.inline(F.array(
            F.struct(F.lit("ingest").alias("section"), F.lit("input_rows").alias("measure"),
                     F.col("input_rows").cast("double").alias("value")),
            F.struct(F.lit("ingest").alias("section"), F.lit("rejected_rows").alias("measure"),
                     F.col("rejected_rows").cast("double").alias("value")),
        ))))
    return rows


def run_quality_report(spark: SparkSession, path: str, out_dir: str,
                       workdir: str | None = None) -> DataFrame:
    """The full data-quality report on the file or folder at ``path``."""
    workdir = workdir or scratch_path(spark, "quality_report_work")
    df, ingest = _source_frame(spark, path, f"{out_dir}/quarantine")
    return quality_report_over(spark, df, path, out_dir, workdir, extra=ingest)


# --------------------------------------------------------------------------- analyst report

def build_trip_report(spark: SparkSession, trips: DataFrame, lookup: DataFrame,
                      out_dir: str) -> DataFrame:
    """Write the four report tables under ``out_dir`` and return the raw-data table.

    raw_data: cleaned rows with their pickup hour; payment_codes: the code
    list; summary_pivot: revenue by hour and payment label (long form);
    lookup: each cleaned row's payment name by exact lookup.
    """
    cleaned = materialize(spark, audited_cleanse(trips), f"{out_dir}/_cleaned")
    raw_data = with_pickup_hour(cleaned).select(*data_columns(cleaned), "hour")
    raw_data = materialize(spark, raw_data, f"{out_dir}/raw_data")
    write_parquet(lookup, f"{out_dir}/payment_codes")
    write_parquet(revenue_pivot_long(cleaned), f"{out_dir}/summary_pivot")
    small = lookup.count() <= int_setting(spark, "broadcastLookupRows", MAX_BROADCAST_LOOKUP_ROWS)
    write_parquet(lookup_enrich(cleaned, lookup, small), f"{out_dir}/lookup")
    return raw_data


def build_sample_report(spark: SparkSession, rows: DataFrame, lookup: DataFrame, source: str,
                        out_dir: str) -> DataFrame:
    """From raw trips in the sample layout to the labelled analyst report, which is returned.

    Writes the quality report's files, the payment code list and the revenue
    pivot of the cleaned rows under ``out_dir``. Repeats are rows that are equal
    in the columns that ``rows`` has.
    """
    work = scratch_path(spark, "sample_report")
    quality_report_over(spark, rows, source, out_dir, work)
    # The quality report has written the distinct rows with their first ordinals.
    cleaned = audited_cleanse(spark.read.parquet(f"{work}/groups"), distinct=True)
    write_parquet(lookup, f"{out_dir}/payment_codes")
    write_parquet(revenue_pivot_long(cleaned), f"{out_dir}/summary_pivot")
    labels = lookup.select(F.col("payment_type").alias("_code"), "payment_name")
    if lookup.count() <= int_setting(spark, "broadcastLookupRows", MAX_BROADCAST_LOOKUP_ROWS):
        labels = F.broadcast(labels)
    numbered = with_pickup_hour(sequence_ids(cleaned, ORDINAL, "row_id", start=1))
    report = numbered.join(labels, F.col("payment_type") == F.col("_code"), "left").select(
        "row_id", *data_columns(cleaned), "hour", "payment_name")
    return materialize(spark, report, f"{out_dir}/report")


# --------------------------------------------------------------------------- jobs

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report over the trip Parquet file."""
    out = scratch_path(spark, "quality_report")
    return run_quality_report(spark, trips_path(folder), out, f"{out}/_work")


def csv_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report over the CSV-exported feed after strict parsing."""
    out = scratch_path(spark, "csv_quality_report")
    text = read_table(spark, table_path(folder, "trip_text"), ordinal=True)
    result = ingest_trip_text(spark, text, f"{out}/quarantine", keep=[ORDINAL])
    return quality_report_over(spark, result.accepted, table_path(folder, "trip_text"), out,
                               f"{out}/_work", extra=result.counts)


def csv_trip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the CSV-exported feed; rejected rows go to a quarantine and
    the input, accepted and rejected row counts to ``counts``."""
    out = scratch_path(spark, "csv_trip_ingest")
    text = read_trip_text(spark, table_path(folder, "trip_text"))
    result = ingest_trip_text(spark, text, f"{out}/quarantine")
    write_parquet(result.counts, f"{out}/counts")
    return result.accepted


def parquet_to_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trips as CSV and return the written files read back with their types."""
    out = scratch_path(spark, "trips_csv")
    export_csv(read_trips(spark, trips_path(folder), ordinal=False), out)
    return read_csv_typed(spark, out, TRIP_COLUMNS)


def _lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "payment_lookup"))


def revenue_pivot(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, trips_path(folder), ordinal=False)
    return revenue_pivot_long(audited_cleanse(trips))


def payment_lookup_enrich(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, trips_path(folder))
    lookup = _lookup_table(spark, folder)
    small = lookup.count() <= int_setting(spark, "broadcastLookupRows", MAX_BROADCAST_LOOKUP_ROWS)
    return lookup_enrich(audited_cleanse(trips), lookup, small)


def trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """The analyst report tables over the audited cleaned trips."""
    trips = read_trips(spark, trips_path(folder))
    return build_trip_report(spark, trips, _lookup_table(spark, folder),
                             scratch_path(spark, "trip_report"))


def sample_layout_report(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled report over the sample layout's columns of the folder's trips."""
    path = trips_path(folder)
    return build_sample_report(spark, read_trips(spark, path).select(ORDINAL, *SAMPLE_COLUMNS),
                               _lookup_table(spark, folder), path, scratch_path(spark, "sample_layout_report"))
