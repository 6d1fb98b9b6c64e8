"""Order-dependent jobs against brute-force pandas versions over the same file.

pandas keeps the file's row order, so "first in input order" is simply the
first row; NaN and None are both missing there.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from rowcheck import assert_same_rows, spark_rows
from tripmart.plans import quality_jobs, report_jobs, star_jobs

PAYMENT = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    """The smallest scale, and the copy with NULLs, repeated rows and repeated keys."""
    from rowcheck import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not present")
    return path


@pytest.fixture(scope="module")
def raw(folder):
    return pd.read_parquet(os.path.join(folder, "trips.parquet"))


def _none(value):
    return None if isinstance(value, float) and np.isnan(value) else value


def _first_seen_keys(values: pd.Series) -> dict:
    return {v: i + 1 for i, v in enumerate(values.drop_duplicates())}


def test_star_fact_keys(spark, folder, raw):
    clean = raw.dropna().drop_duplicates()
    keys = {c: _first_seen_keys(clean[c]) for c in
            ["VendorID", "tpep_pickup_datetime", "payment_type", "RatecodeID"]}
    loc = _first_seen_keys(pd.concat([clean["PULocationID"], clean["DOLocationID"]]))
    expected = [
        (keys["VendorID"][r.VendorID], keys["tpep_pickup_datetime"][r.tpep_pickup_datetime],
         keys["payment_type"][r.payment_type], loc[r.PULocationID], loc[r.DOLocationID],
         r.passenger_count, r.trip_distance, r.fare_amount, r.tip_amount, r.total_amount,
         keys["RatecodeID"][r.RatecodeID])
        for r in clean.itertuples()
    ]
    assert_same_rows(spark_rows(star_jobs.star_build(spark, folder)), expected)
    dims = spark_rows(star_jobs.location_dim(spark, folder))
    assert sorted(dims) == sorted((k, v) for v, k in loc.items())


def test_trip_ids_follow_file_order(spark, folder, raw):
    clean = raw.dropna().drop_duplicates().reset_index(drop=True)
    got = star_jobs.trip_ids(spark, folder).orderBy("trip_id").toPandas()
    assert got["trip_id"].tolist() == list(range(len(clean)))
    pd.testing.assert_series_equal(got["total_amount"], clean["total_amount"], check_names=False)
    pd.testing.assert_series_equal(got["tpep_pickup_datetime"], clean["tpep_pickup_datetime"],
                                   check_names=False, check_dtype=False)


def test_first_rows_preview(spark, folder, raw):
    expected = raw.dropna().head(5)
    got = quality_jobs.first_rows_preview(spark, folder).toPandas()
    pd.testing.assert_frame_equal(got.reset_index(drop=True), expected.reset_index(drop=True),
                                  check_dtype=False)


def test_trip_ingest_ordinal_and_nan(spark, folder, raw):
    got = quality_jobs.trip_ingest(spark, folder).orderBy("_row_ord").toPandas()
    assert got["_row_ord"].tolist() == list(range(len(raw)))
    for c in raw.columns:
        if raw[c].dtype == float:
            assert got[c].isna().sum() == raw[c].isna().sum()


def test_column_profile(spark, folder, raw):
    prof = {r.column_name: r for r in quality_jobs.column_profile(spark, folder).collect()}
    assert list(prof) == list(raw.columns)
    for c in raw.columns:
        row = prof[c]
        assert row.null_count == raw[c].isna().sum()
        assert row.unique_count == raw[c].nunique()
        assert row.null_pct == pytest.approx(round(100 * raw[c].isna().mean(), 2))
        first = raw[c].dropna().iloc[0]
        if isinstance(first, (float, np.floating)):
            assert float(row.sample_value) == first
        else:
            assert row.sample_value == str(first)


def test_approximate_profile_and_statistics(spark, sf_medium):
    raw = pd.read_parquet(os.path.join(sf_medium, "trips.parquet"))
    approx = {r.column_name: r for r in quality_jobs.approx_column_profile(spark, sf_medium).collect()}
    for c in raw.columns:
        exact = raw[c].nunique()
        assert abs(approx[c].approx_unique_count - exact) <= 0.05 * exact
        assert approx[c].null_count == raw[c].isna().sum()
    stats = {r.column_name: r for r in quality_jobs.approx_summary_statistics(spark, sf_medium).collect()}
    for c, row in stats.items():
        values = np.sort(raw[c].dropna().to_numpy(dtype=float))
        n = len(values)
        assert row["count"] == n
        for p, q in ((0.25, row.approx_q25), (0.5, row.approx_q50), (0.75, row.approx_q75)):
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            assert lo <= hi, f"{c}: {q} is not a value of the column"
            target = p * n
            assert min(abs(k - target) for k in (lo, hi)) <= 0.01 * n or lo <= target <= hi


def test_lookup_row_ids_follow_first_occurrence(spark, folder, raw):
    t = raw.drop_duplicates()
    t = t.dropna(subset=["fare_amount", "trip_distance", "tpep_pickup_datetime"])
    bad = ((t.fare_amount < 0) | (t.trip_distance <= 0) | (t.passenger_count == 0)
           | t.passenger_count.isna() | (t.total_amount < t.fare_amount)
           | (t.tpep_dropoff_datetime < t.tpep_pickup_datetime))
    t = t[~bad].reset_index(drop=True)
    expected = [(i + 1, _none(r.payment_type), _none(r.fare_amount), _none(r.tip_amount),
                 _none(r.total_amount), PAYMENT.get(_none(r.payment_type)))
                for i, r in enumerate(t.itertuples())]
    got = spark_rows(report_jobs.payment_lookup_enrich(spark, folder))
    assert_same_rows(got, expected)
