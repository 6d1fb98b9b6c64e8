"""Published stars, single dimensions, column profiles and nanosecond timestamps, on made-up or given trips."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowcheck import assert_same_rows, duck_views, spark_rows
from tripmart.operators.dimensional import FACT_MEASURES, STAR_TABLES, star_view
from tripmart.plans import quality_jobs, quality_sql, report_jobs, star_jobs
from tripmart.plans.star import load_star
from tripmart.sources.parquet import read_trips


def files_under(folder: str) -> set[str]:
    return {f for _, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_publishing_again_replaces_the_tables_and_their_files(spark, sf_small, tmp_path):
    place = str(tmp_path / "star")
    first = star_jobs.publish_star(spark, sf_small, "star_again", place).collect()
    old = files_under(place)
    assert star_jobs.publish_star(spark, sf_small, "star_again", place).collect() == first
    assert old and not old & files_under(place)
    assert spark.table("star_again.fact_table").count() == {r.table_name: r.row_count for r in first}["fact_table"]


def test_a_star_at_a_target_is_replaced_and_can_be_queried(spark, sf_small, tmp_path):
    place = str(tmp_path / "star")
    rows = star_jobs.star_build(spark, sf_small, target=place).count()
    old = files_under(place)
    assert star_jobs.star_build(spark, sf_small, target=place).count() == rows
    assert set(STAR_TABLES) <= set(os.listdir(place)) and not old & files_under(place)
    assert load_star(spark, place).fact.count() == rows


@pytest.mark.parametrize("name", ["payment_dim", "datetime_dim", "location_dim", "vendor_dim", "rate_dim"])
def test_single_dimensions_equal_those_of_the_star(spark, sf_small, name):
    alone = getattr(star_jobs, name)(spark, sf_small).collect()
    whole = star_jobs._star(spark, sf_small, only=[name], with_fact=False).dims[name].collect()
    assert sorted(alone) == sorted(whole)


def test_nanoseconds_keep_every_microsecond(spark, tmp_path):
    rng = random.Random(1)
    micros = [rng.randrange(-10**15, 2 * 10**15) for _ in range(3000)]
    nanos = [1000 * m + rng.randrange(1000) for m in micros]
    path = str(tmp_path / "nanos.parquet")
    pq.write_table(pa.table({"VendorID": range(3000), "tpep_pickup_datetime": pd.to_datetime(nanos, unit="ns")}), path)
    found = {r.VendorID: r.tpep_pickup_datetime for r in read_trips(spark, path).collect()}
    assert found == {i: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m) for i, m in enumerate(micros)}


def test_nanosecond_times_reach_the_quality_report(spark, sf_small, tmp_path):
    setting = "spark.sql.legacy.parquet.nanosAsLong"
    before = spark.conf.get(setting, None)
    trips = pd.read_parquet(os.path.join(sf_small, "trips.parquet")).head(400)
    for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        trips[name] = trips[name].dt.floor("D").astype("datetime64[ns]") + pd.Timedelta(hours=3)
    path = str(tmp_path / "trips.parquet")
    pq.write_table(pa.Table.from_pandas(trips, preserve_index=False), path, version="2.6")
    report_jobs.run_quality_report(spark, path, str(tmp_path / "out")).collect()
    cleaned = spark.read.parquet(f"{tmp_path}/out/cleaned_tripdata.parquet")
    assert cleaned.schema["tpep_pickup_datetime"].dataType.simpleString() == "timestamp_ntz"
    assert {r[0].hour for r in cleaned.select("tpep_pickup_datetime").collect()} == {3}
    assert spark.conf.get(setting, None) == before


@pytest.mark.parametrize("job,rows", [
    (star_jobs.star_build_nulls_only, quality_sql.DROP_INCOMPLETE_ROWS_SQL),
    (star_jobs.audited_star_build, quality_sql.AUDITED_CLEANSE_SQL)])
def test_stars_under_other_policies_keep_their_rows(spark, sf_small, tmp_path, job, rows):
    job(spark, sf_small, target=str(tmp_path)).count()
    star = load_star(spark, str(tmp_path))
    natural = ["VendorID", "tpep_pickup_datetime", "payment_type", "PULocationID", "DOLocationID", "RatecodeID",
               *FACT_MEASURES]
    assert_same_rows(spark_rows(star_view(star).select(natural)),
                     duck_views(sf_small).execute(f"SELECT {', '.join(natural)} FROM ({rows})").fetchall())


@pytest.mark.parametrize("table,job", [
    ("lineitem", quality_jobs.lineitem_column_profile), ("events", quality_jobs.events_column_profile),
    ("documents", quality_jobs.documents_column_profile)])
def test_generic_column_profiles(spark, sf_small, table, job):
    data = pd.read_parquet(os.path.join(sf_small, f"{table}.parquet"))
    found = {r.column_name: r for r in job(spark, sf_small).collect()}
    assert list(found) == list(data.columns)
    for name, row in found.items():
        assert (row.null_count, row.unique_count) == (data[name].isna().sum(), data[name].nunique())
        assert row.null_pct == pytest.approx(100 * data[name].isna().mean(), abs=0.005)
