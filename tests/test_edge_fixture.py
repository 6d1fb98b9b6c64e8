"""Golden tests on a ten-row fixture whose answers were worked out by hand.

The rows are made up for the test: a repeat (rows 0 and 2), a missing
passenger count (3), a missing rate code (4), a missing fare (5), a refund
(6), a zero-distance, zero-passenger trip (7), unmapped vendor, rate and
payment codes (8) and a dropoff before its pickup (9).
"""

from __future__ import annotations

import io

import pandas as pd
import pytest
from pyspark.sql import types as T

from rowcheck import assert_same_rows, spark_rows
from tripmart.operators import cleansing, profiling
from tripmart.operators.reporting import revenue_pivot_long
from tripmart.plans.star import build_star

CSV = """_row_ord,VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,PULocationID,DOLocationID,payment_type,fare_amount,tip_amount,tolls_amount,total_amount
0,2,2026-01-05 08:00:00,2026-01-05 08:20:00,1.0,2.0,1.0,50,10,2,10.00,0.00,0.00,10.00
1,1,2026-01-05 08:00:00,2026-01-05 08:30:00,2.0,5.0,2.0,20,50,1,20.00,4.00,0.00,24.00
2,2,2026-01-05 08:00:00,2026-01-05 08:20:00,1.0,2.0,1.0,50,10,2,10.00,0.00,0.00,10.00
3,1,2026-01-06 09:00:00,2026-01-06 09:10:00,,1.0,1.0,99,98,1,6.00,1.00,0.00,7.00
4,2,2026-01-06 09:15:00,2026-01-06 09:25:00,1.0,1.0,,97,96,1,6.00,1.00,0.00,7.00
5,2,2026-01-07 10:00:00,2026-01-07 10:10:00,1.0,1.0,1.0,95,94,2,,0.00,0.00,6.00
6,1,2026-02-02 11:00:00,2026-02-02 11:10:00,1.0,1.0,1.0,30,20,4,-5.00,0.00,0.00,-5.00
7,1,2026-02-03 12:00:00,2026-02-03 12:05:00,0.0,0.0,1.0,30,40,3,4.00,1.00,0.00,5.00
8,7,2026-04-01 13:00:00,2026-04-01 13:00:00,1.0,3.0,99.0,60,10,0,8.50,1.50,0.00,10.00
9,2,2026-04-02 14:00:00,2026-04-02 13:55:00,1.0,2.0,2.0,70,20,5,12.00,5.00,0.00,9.00
"""

SCHEMA = T.StructType([
    T.StructField("_row_ord", T.LongType()), T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()), T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()), T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()), T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()), T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()), T.StructField("total_amount", T.DoubleType()),
])


@pytest.fixture(scope="module")
def trips(spark):
    pdf = pd.read_csv(io.StringIO(CSV), parse_dates=["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    rows = [tuple(None if pd.isna(v) else (v.to_pydatetime() if hasattr(v, "to_pydatetime") else v)
                  for v in r) for r in pdf.itertuples(index=False)]
    rows = [tuple(int(v) if isinstance(v, float) and f.dataType == T.LongType() and v is not None else v
                  for v, f in zip(r, SCHEMA.fields)) for r in rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def star(spark, trips, tmp_path_factory):
    return build_star(spark, trips, str(tmp_path_factory.mktemp("edge_star")), "pipeline")


def _ords(df):
    return sorted(r["_row_ord"] for r in df.select("_row_ord").collect())


def test_duplicates_and_rule_counts(trips):
    assert spark_rows(profiling.duplicate_summary(trips)) == [(1, 10.0)]
    rules = {r.rule_name: (r.violation_count, r.violation_pct)
             for r in profiling.violation_summary(trips).collect()}
    assert len(rules) == 6 and set(rules.values()) == {(1, 10.0)}


def test_cleansing_policies(trips):
    assert _ords(cleansing.cleanse(trips, "audited")) == [0, 1, 4, 8]
    assert _ords(cleansing.cleanse(trips, "pipeline")) == [0, 1, 6, 7, 8, 9]
    assert _ords(cleansing.cleanse(trips, "nulls_only")) == [0, 1, 2, 6, 7, 8, 9]
    assert spark_rows(cleansing.cleansing_audit(trips)) == [(10, 1, 1, 4, 4, 6, 60.0, 40.0)]


def test_dimension_keys_follow_first_appearance(star):
    pay = star.dims["payment_dim"].orderBy("payment_key").collect()
    assert [r.payment_type for r in pay] == [2, 1, 4, 3, 0, 5]
    assert [r.payment_name for r in pay][4] is None
    assert star.dims["datetime_dim"].count() == 5
    loc = star.dims["location_dim"].orderBy("location_key").collect()
    assert [r.location_id for r in loc] == [50, 20, 30, 60, 70, 10, 40]
    ven = star.dims["vendor_dim"].orderBy("vendor_key").collect()
    assert [(r.VendorID, r.vendor_name is None) for r in ven] == [(2, False), (1, False), (7, True)]
    rate = star.dims["rate_dim"].orderBy("rate_code_key").collect()
    assert [(r.RatecodeID, r.rate_name is None) for r in rate] == [(1.0, False), (2.0, False), (99.0, True)]
    # Rows 0 and 1 share the first pickup time, so both carry datetime key 1.
    first = star.dims["datetime_dim"].filter("datetime_key = 1").first()
    assert str(first.tpep_pickup_datetime) == "2026-01-05 08:00:00"
    assert star.fact.filter("datetime_key = 1").count() == 2


def test_revenue_pivot_on_audited_rows(trips):
    cells = {(r.hour, r.column_name): r.amount
             for r in revenue_pivot_long(cleansing.cleanse(trips, "audited")).collect()}
    assert cells == {(8, "Cash"): 10.0, (8, "Credit card"): 24.0, (8, "Grand Total"): 34.0,
                     (9, "Cash"): 0.0, (9, "Credit card"): 7.0, (9, "Grand Total"): 7.0}


def test_profile_and_statistics(spark, trips, tmp_path):
    prof = {r.column_name: r for r in profiling.column_profile(trips).collect()}
    pc = prof["passenger_count"]
    assert (pc.null_count, pc.null_pct, pc.unique_count, pc.sample_value) == (1, 10.0, 3, "1.0")
    stats = {r.column_name: r for r in
             profiling.summary_statistics(spark, trips, str(tmp_path / "q")).collect()}
    t = stats["total_amount"]
    assert (round(t.mean, 9), t.q25, t.q50, t.q75) == (8.3, 6.25, 8.0, 10.0)


def test_results_do_not_depend_on_partitioning(spark, trips, tmp_path):
    one = build_star(spark, trips.repartition(1), str(tmp_path / "one"))
    seven = build_star(spark, trips.repartition(7), str(tmp_path / "seven"))
    for name in one.dims:
        assert_same_rows(spark_rows(one.dims[name]), spark_rows(seven.dims[name]))
    assert_same_rows(spark_rows(one.fact), spark_rows(seven.fact))


def test_wide_pivot_has_observed_labels_sorted_and_a_total(trips):
    from tripmart.operators.reporting import revenue_pivot_wide

    wide = revenue_pivot_wide(cleansing.cleanse(trips, "audited"))
    assert wide.columns == ["hour", "Cash", "Credit card", "Grand Total"]
    assert [tuple(r) for r in wide.collect()] == [(8, 10.0, 24.0, 34.0), (9, 0.0, 7.0, 7.0)]


def test_integrity_checks_count_broken_stars(star):
    from pyspark.sql import functions as F

    from tripmart.operators.dimensional import Star
    from tripmart.operators.integrity import integrity_checks

    sound = {r.check_name: r.violations for r in integrity_checks(star).collect()}
    assert len(sound) == 14 and set(sound.values()) == {0}
    # Break it: vendor key 2 renumbered to 1 (a repeated key, and fact rows
    # pointing at a key that no longer exists), and one cleansed row dropped.
    vendor = star.dims["vendor_dim"].withColumn(
        "vendor_key", F.when(F.col("vendor_key") == 2, F.lit(1)).otherwise(F.col("vendor_key")))
    broken = Star(dims={**star.dims, "vendor_dim": vendor}, fact=star.fact,
                  cleansed=star.cleansed.filter("_row_ord <> 9"))
    got = {r.check_name: r.violations for r in integrity_checks(broken).collect()}
    assert got["vendor_dim_keys"] == 2          # two rows share key 1
    assert got["fact_dangling_keys"] == 3       # the vendor-1 trips (rows 1, 6 and 7) lost their key
    assert got["fact_row_difference"] == 1
    assert got["rejoin_mismatch"] > 0


def test_publish_replaces_tables_in_a_named_namespace(spark, star, tmp_path):
    from tripmart.operators.dimensional import STAR_TABLES
    from tripmart.sources.sinks import publish_tables

    location = str(tmp_path / "warehouse")
    first = dict(publish_tables(spark, star.tables(), "edge_star_test", location, STAR_TABLES).collect())
    assert first == {"payment_dim": 6, "datetime_dim": 5, "location_dim": 7, "vendor_dim": 3,
                     "rate_dim": 3, "fact_table": 6}
    again = dict(publish_tables(spark, star.tables(), "edge_star_test", location, STAR_TABLES).collect())
    assert again == first
    assert spark.table("edge_star_test.fact_table").count() == 6
