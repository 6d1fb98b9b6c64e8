"""Report, ingest and export jobs against DuckDB statements, plus their side outputs."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcheck import assert_same_rows, duck_views, spark_rows
from tripmart.plans import report_jobs as R
from tripmart.plans import report_sql as S
from tripmart.plans.report_jobs import run_quality_report
from tripmart.schema import ORDINAL, SAMPLE_COLUMNS, TRIP_COLUMNS
from tripmart.sources.sinks import export_csv, read_csv_typed

CASES = [
    ("revenue_pivot", R.revenue_pivot, S.REVENUE_PIVOT_SQL),
    ("trip_report", R.trip_report, S.TRIP_REPORT_SQL),
    ("parquet_to_csv_export", R.parquet_to_csv_export, S.PARQUET_TO_CSV_EXPORT_SQL),
    ("quality_report", R.quality_report, S.QUALITY_REPORT_SQL),
    ("csv_trip_ingest", R.csv_trip_ingest, S.CSV_TRIP_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_medium, name, job, sql):
    actual = spark_rows(job(spark, sf_medium))
    expected = duck_views(sf_medium).execute(sql).fetchall()
    assert_same_rows(actual, expected)


def test_lookup_enrich_numbers_rows_and_labels(spark, sf_medium):
    rows = R.payment_lookup_enrich(spark, sf_medium).collect()
    ids = sorted(r.row_id for r in rows)
    assert ids == list(range(1, len(rows) + 1))
    labels = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}
    assert all(r.payment_name == labels.get(r.payment_type) for r in rows)


def test_csv_quality_report_counts_rejects(spark, sf_medium):
    rows = {(r.section, r.measure): r.value for r in R.csv_quality_report(spark, sf_medium).collect()}
    rejected = duck_views(sf_medium).execute(S.CSV_REJECTED_COUNT_SQL).fetchone()[0]
    accepted = len(duck_views(sf_medium).execute(S.CSV_TRIP_INGEST_SQL).fetchall())
    assert len(rows) == 26
    assert rows[("ingest", "rejected_rows")] == rejected
    assert rows[("ingest", "input_rows")] == rejected + accepted
    assert rows[("shape", "rows")] == accepted


def test_quality_report_writes_outputs(spark, sf_small, tmp_path):
    out = str(tmp_path / "report")
    path = os.path.join(sf_small, "trips.parquet")
    rows = R.run_quality_report(spark, path, out, str(tmp_path / "work")).collect()
    assert len(rows) == 24
    [doc_file] = glob.glob(f"{out}/dq_report.json/part-*.json")
    with open(doc_file) as fh:
        doc = json.loads(fh.readline())
    assert set(doc) == {"source", "shape", "duplicates", "business_rule_violations", "cleansing_summary"}
    assert doc["shape"]["columns"] == 19
    profile = spark.read.option("header", True).csv(f"{out}/dq_column_profile.csv")
    assert profile.columns[0] == "column_name" and profile.count() == 19
    n_cleaned = spark.read.parquet(f"{out}/cleaned_tripdata.parquet").count()
    assert n_cleaned == doc["cleansing_summary"]["final_rows"]
    # A second run replaces the first rather than adding to it.
    R.run_quality_report(spark, path, out, str(tmp_path / "work2")).collect()
    assert spark.read.parquet(f"{out}/cleaned_tripdata.parquet").count() == n_cleaned


def test_missing_input_is_a_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not found"):
        R.trip_report(spark, str(tmp_path / "nowhere"))


def test_csv_quality_report_matches_sql(spark, sf_medium):
    actual = spark_rows(R.csv_quality_report(spark, sf_medium))
    expected = duck_views(sf_medium).execute(S.CSV_QUALITY_REPORT_SQL).fetchall()
    assert_same_rows(actual, expected)


def test_csv_round_trip_keeps_input_order(spark, sf_small, tmp_path):
    """Rows exported to several CSV files come back with ordinals in file order."""
    import pandas as pd

    from tripmart.sources.parquet import read_trips
    from tripmart.sources.text import read_trip_text

    out = str(tmp_path / "csv")
    R.export_csv(read_trips(spark, os.path.join(sf_small, "trips.parquet"), ordinal=False)
                 .repartition(4), out)
    parts = sorted(glob.glob(f"{out}/part-*.csv"))
    assert len(parts) > 1
    expected = pd.concat([pd.read_csv(p, dtype=str, keep_default_na=False) for p in parts],
                         ignore_index=True)
    got = read_trip_text(spark, out, ordinal=True).orderBy("_row_ord").toPandas()
    assert got["_row_ord"].tolist() == list(range(len(expected)))
    assert got["tpep_pickup_datetime"].tolist() == expected["tpep_pickup_datetime"].tolist()


def test_csv_export_keeps_awkward_text(spark, tmp_path):
    values = ["", " Y ", None, "two\nlines", "a\r\nb", 'say "hi"', '\\"', "back\\", "a,b", "NaN", "\t"]
    rows = list(enumerate(values))
    export_csv(spark.createDataFrame(rows, "id long, note string").repartition(2), str(tmp_path / "notes"))
    back = read_csv_typed(spark, str(tmp_path / "notes"), [("id", T.LongType()), ("note", T.StringType())])
    assert sorted(map(tuple, back.collect())) == rows


def test_quality_report_of_other_csv_takes_the_first_sample_value(spark, tmp_path):
    source = tmp_path / "fares.csv"
    source.write_text("VendorID,fare_amount\n" + "".join(f"1,{20.5 - k / 100:.2f}\n" for k in range(900)))
    run_quality_report(spark, str(source), str(tmp_path / "out"), str(tmp_path / "work"))
    profile = spark.read.option("header", True).csv(str(tmp_path / "out" / "dq_column_profile.csv"))
    assert {r.column_name: r.sample_value for r in profile.collect()} == {"VendorID": "1", "fare_amount": "20.5"}


def test_long_partition_is_exported_as_several_files(spark, tmp_path):
    path = str(tmp_path / "long")
    export_csv(spark.range(0, 1_200_000, 1, 1), path)
    sizes = [sum(1 for _ in open(f)) - 1 for f in glob.glob(f"{path}/part-*.csv")]
    assert sum(sizes) == 1_200_000 and max(sizes) <= 500_000
    found = read_csv_typed(spark, path, [("id", T.LongType())])
    assert (found.count(), found.distinct().count()) == (1_200_000, 1_200_000)


def _sample_trip(place, fare=10.0, code=1, passengers=1.0, zone=4):
    day = dt.datetime(2026, 1, 5)
    return (place, 1, day.replace(hour=8), day.replace(hour=9), passengers, 2.0, 1.0, zone, 5, code, fare, 1.0, 0.0, 20.0)


def _counted(rows, taken):
    """``rows``, adding one to the accumulator ``taken`` whenever a row is taken."""
    def take(_):
        taken.add(1)
        return True

    return rows.filter(F.udf(take, "boolean").asNondeterministic()(ORDINAL))


def test_revenue_pivot_takes_the_trips_once(spark):
    day = dt.datetime(2026, 1, 5, 8)
    trips = [(0, day, 1, 2.5), (1, day, 1, None), (2, day, 9, 4.0), (3, day, None, 5.0), (4, None, 1, 1.25),
             (5, day.replace(hour=9), 2, None), (6, day.replace(hour=10), None, 7.0)]
    rows = spark.createDataFrame(
        trips, f"{ORDINAL} bigint, tpep_pickup_datetime timestamp_ntz, payment_type bigint, total_amount double")
    taken = spark.sparkContext.accumulator(0)
    cells = {(r.hour, r.column_name): r.amount for r in R.revenue_pivot_long(_counted(rows, taken)).collect()}
    assert taken.value == len(trips)
    assert cells == {(hour, name): amount for hour, *amounts in ((None, 1.25, 0, 1.25), (8, 2.5, 0, 2.5), (9, 0, 0, 0))
                     for name, amount in zip(("Credit card", "Cash", "Grand Total"), amounts)}
    assert R.revenue_pivot_long(rows.filter("false")).count() == 0


def test_sample_report_takes_the_raw_trips_once(spark, tmp_path):
    types = dict(TRIP_COLUMNS)
    schema = T.StructType([T.StructField(ORDINAL, T.LongType())] + [T.StructField(c, types[c]) for c in SAMPLE_COLUMNS])
    trips = [_sample_trip(0), _sample_trip(1, fare=None), _sample_trip(2, code=None), _sample_trip(3),
             _sample_trip(4, code=9, zone=None), _sample_trip(5, passengers=None), _sample_trip(6, code=None),
             _sample_trip(7, fare=-1.0), _sample_trip(8, code=2)]
    taken = spark.sparkContext.accumulator(0)
    rows = _counted(spark.createDataFrame(trips, schema), taken)
    lookup = spark.createDataFrame([(1, "Credit card"), (2, "Cash")], "payment_type bigint, payment_name string")
    report = R.build_sample_report(spark, rows, lookup, "made-up trips", str(tmp_path / "report"))
    assert taken.value == len(trips)
    found = report.orderBy("row_id").select("row_id", "payment_type", "PULocationID", "hour", "payment_name")
    assert spark_rows(found) == [(1, 1, 4, 8, "Credit card"), (2, None, 4, 8, None), (3, 9, None, 8, None),
                                 (4, 2, 4, 8, "Cash")]
    none = R.build_sample_report(spark, rows.filter("false"), lookup, "no trips", str(tmp_path / "empty"))
    assert none.columns == report.columns and none.count() == 0
