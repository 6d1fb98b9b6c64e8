"""Corrections, outliers, balances, archive, warehouse, combined feeds and learned trips."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from rowcheck import assert_same_rows, duck_views, spark_rows
from tripmart.operators import outliers
from tripmart.operators.demand import forecast_week, learn_demand
from tripmart.plans import (feed_jobs, star_jobs,
                            trip_sql)
from tripmart.streaming.zone_revenue import start_zone_revenue, zone_revenue


def test_quartiles_of_a_hot_group_cut_into_many_ranges(spark, monkeypatch):
    """Made-up fares; one zone has most of them, spread over far more values than a range holds."""
    monkeypatch.setattr(outliers, "BUCKET_UNITS", 8)
    rng = random.Random(5)
    rows = [(132 if i % 10 else None, None if i % 3 else 2.0, round(rng.gauss(20, 9), 2)) for i in range(3000)]
    trips = spark.createDataFrame(rows, "zone long, rate double, fare double").repartition(7)
    ranges = outliers.usual_ranges(outliers.quartile_counts(trips, ["zone", "rate"], ["fare"]), ["zone", "rate"])
    data = pd.DataFrame(rows, columns=["zone", "rate", "fare"])
    quartiles = data.groupby(["zone", "rate"], dropna=False)["fare"].quantile([0.25, 0.75]).unstack()
    found = {(r.zone, r.rate): (r.low, r.high) for r in ranges.collect()}
    assert len(found) == len(quartiles) == 4
    for (zone, rate), q in quartiles.iterrows():
        low, high = found[None if pd.isna(zone) else zone, None if pd.isna(rate) else rate]
        assert low / 400 == pytest.approx(q[0.25] - 3 * (q[0.75] - q[0.25]))
        assert high / 400 == pytest.approx(q[0.75] + 3 * (q[0.75] - q[0.25]))


def test_revenue_stream_resumes_and_ignores_late_copies(spark, sf_small, tmp_path):
    raw = pd.read_parquet(os.path.join(sf_small, "trips.parquet"))
    root, source = str(tmp_path / "state"), str(tmp_path / "trips-*.parquet")
    for i, rows in enumerate([raw.iloc[:2000], raw.iloc[500:900], raw.iloc[1500:]]):
        rows.to_parquet(tmp_path / f"trips-{9 - i}.parquet", index=False)
        start_zone_revenue(spark, source, root).awaitTermination()
    assert_same_rows(spark_rows(zone_revenue(spark, root)),
                     duck_views(sf_small).execute(trip_sql.ZONE_REVENUE_SQL).fetchall())


def test_forecast_reads_no_later_trip_and_starts_at_a_full_hour(spark):
    """Made-up pickups; zone 2 had its last trips long before the weeks that are learned from."""
    start = datetime(2026, 1, 24, 23, 30)
    rows = [(1, start - timedelta(hours=h)) for h in range(1, 500, 3)] + [(2, datetime(2025, 6, 1))]
    later = [(1, start + timedelta(hours=h)) for h in range(90)] + [(3, start)]
    schema = "PULocationID long, tpep_pickup_datetime timestamp_ntz"
    first, second = (sorted(map(tuple, forecast_week(learn_demand(
        spark.createDataFrame(given, schema), start), start).collect())) for given in (rows, rows + later))
    assert first == second and len(first) == 2 * 168
    assert first[0][1] == datetime(2026, 1, 25) and sum(r[2] for r in first if r[0] == 2) == 0


def test_feed_report_accounts_for_every_row(spark, sf_small, tmp_path):
    loaded = feed_jobs.combined_feed_load(spark, sf_small, str(tmp_path)).groupBy("feed").count().collect()
    report = {r.feed: r.asDict() for r in spark.read.parquet(f"{tmp_path}/feed_report").collect()}
    for feed, rows in report.items():
        given = len(pd.read_parquet(os.path.join(sf_small, f"{feed}.parquet")))
        parts = [rows[f"{p}_rows"] for p in ("rejected", "incomplete", "repeated", "loaded")]
        assert rows["input_rows"] == sum(parts) == given and min(parts) >= 0
    assert {r.feed: r["count"] for r in loaded} == {f: r["loaded_rows"] for f, r in report.items()}
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == report["trip_text"]["rejected_rows"]


def test_questions_write_only_the_columns_they_need(spark, sf_small):
    [path] = {p for p in star_jobs.top_pickup_locations(spark, sf_small).inputFiles() if "/cleansed/" in p}
    assert spark.read.parquet(path).columns == ["_row_ord", "DOLocationID", "PULocationID", "total_amount"]
