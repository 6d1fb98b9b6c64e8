"""Edge cases: empty and all-NULL input, tables without trip columns, NaN,
nanosecond timestamps, repeats with NULLs, tier boundaries, missing paths.

All rows here are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcheck import spark_rows
from tripmart.functions.rounding import half_away_quotient, ratio_rounded
from tripmart.functions.tiers import tipping_tier
from tripmart.operators import cleansing, profiling
from tripmart.operators.dimensional import FACT_COLUMNS
from tripmart.plans.star import build_star
from tripmart.schema import TRIP_SCHEMA
from tripmart.sources.parquet import read_table, read_trips


def _empty_trips(spark):
    return spark.createDataFrame([], TRIP_SCHEMA)


def test_empty_table_measures(spark):
    empty = _empty_trips(spark)
    assert spark_rows(profiling.duplicate_summary(empty)) == [(0, 0.0)]
    assert {r.violation_pct for r in profiling.violation_summary(empty).collect()} == {0.0}
    assert spark_rows(cleansing.cleansing_audit(empty)) == [(0, 0, 0, 0, 0, 0, 0.0, 100.0)]
    prof = profiling.column_profile(empty).collect()
    assert all(r.null_pct is None and r.unique_count == 0 and r.sample_value is None for r in prof)


def test_all_null_column_and_no_trip_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, None, None)],
                               "k bigint, empty double, s string")
    prof = {r.column_name: r for r in profiling.column_profile(df).collect()}
    assert (prof["empty"].unique_count, prof["empty"].sample_value) == (0, None)
    # No rule applies; with no required column present, every column is required.
    assert cleansing.applicable_rules(df) == []
    assert spark_rows(cleansing.cleansing_audit(df)) == [(3, 1, 2, 0, 0, 3, 100.0, 0.0)]
    stats = {r.column_name: r for r in profiling.summary_statistics(spark, df, str(tmp_path / "q")).collect()}
    assert stats["empty"]["count"] == 0 and stats["empty"].q50 is None and stats["empty"].std is None
    assert stats["k"].q50 == 1.0


def test_nan_behaves_like_null(spark, tmp_path):
    path = str(tmp_path / "nan.parquet")
    pd.DataFrame({"a": [1.0, float("nan"), None], "b": [1, 2, 3]}).to_parquet(path, index=False)
    df = read_table(spark, path)
    assert df.filter(F.col("a").isNull()).count() == 2
    prof = {r.column_name: r for r in profiling.column_profile(df).collect()}
    assert prof["a"].null_count == 2 and prof["a"].unique_count == 1


def test_three_identical_rows_with_a_null_count_two_copies(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, None)], "a bigint, b string")
    assert spark_rows(profiling.duplicate_summary(df)) == [(2, 50.0)]


def test_null_only_in_extra_column(spark):
    row = (0, 1, dt.datetime(2026, 1, 5, 8), dt.datetime(2026, 1, 5, 8, 20), 1.0, 2.0, 1.0, None,
           50, 10, 2, 10.0, 0.0, 0.5, 0.0, 0.0, 1.0, 11.5, 2.5, 0.0)
    df = spark.createDataFrame([row], T.StructType([T.StructField("_row_ord", T.LongType())]
                                                   + TRIP_SCHEMA.fields))
    assert cleansing.cleanse(df, "pipeline").count() == 0
    assert cleansing.cleanse(df, "audited").count() == 1


def test_rows_differing_only_in_tolls_give_two_identical_fact_rows(spark, tmp_path):
    base = [1, dt.datetime(2026, 1, 5, 8), dt.datetime(2026, 1, 5, 8, 20), 1.0, 2.0, 1.0, "N",
            50, 10, 2, 10.0, 0.0, 0.5, 0.0, 0.0, 1.0, 11.5, 2.5, 0.0]
    other = list(base)
    other[14] = 6.55  # tolls_amount
    df = spark.createDataFrame([tuple([0] + base), tuple([1] + other)],
                               T.StructType([T.StructField("_row_ord", T.LongType())] + TRIP_SCHEMA.fields))
    fact = build_star(spark, df, str(tmp_path / "star")).fact.select(*FACT_COLUMNS).collect()
    assert len(fact) == 2 and fact[0] == fact[1]


def test_tier_boundaries(spark):
    df = spark.createDataFrame([(0, 1), (-10, 2), (149, 1), (150, 1), (400, 1), (401, 1), (None, 0)],
                               "tips bigint, n bigint")
    tiers = [r[0] for r in df.select(tipping_tier(F.col("tips"), F.col("n"))).collect()]
    assert tiers == ["No tipping", "Low tipping", "Low tipping", "Moderate tipping",
                     "Moderate tipping", "High tipping", "High tipping"]


def test_half_away_rounding_is_exact(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 3), (2, 3), (-2, 3), (7, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(half_away_quotient("n", "d")).collect()]
    assert [None if v is None else int(v) for v in got] == [3, -3, 0, 1, -1, None]
    assert df.select(ratio_rounded(F.lit(1), F.lit(8), 2, 100)).first()[0] == 12.5


def test_nanosecond_timestamps_and_wall_clock_hours(spark, tmp_path):
    path = str(tmp_path / "nanos.parquet")
    table = pa.table({
        "VendorID": pa.array([1], pa.int32()),
        "tpep_pickup_datetime": pa.array([pd.Timestamp("2026-03-08 02:30:00.123456789")],
                                         pa.timestamp("ns")),
        "tpep_dropoff_datetime": pa.array([pd.Timestamp("2026-03-08 02:40:00")], pa.timestamp("ns")),
        "fare_amount": pa.array([10.0], pa.float32()),
        "extra_column": pa.array(["x"]),
    })
    pq.write_table(table, path)
    df = read_trips(spark, path)
    row = df.first()
    assert row.tpep_pickup_datetime == dt.datetime(2026, 3, 8, 2, 30, 0, 123456)
    assert df.select(F.hour("tpep_pickup_datetime")).first()[0] == 2
    assert dict(df.dtypes)["VendorID"] == "bigint" and dict(df.dtypes)["fare_amount"] == "double"
    assert "extra_column" not in df.columns


def test_missing_path_names_it(spark, tmp_path):
    missing = str(tmp_path / "absent.parquet")
    with pytest.raises(FileNotFoundError, match="absent.parquet"):
        read_trips(spark, missing)


def test_calendar_parts_ignore_the_session_time_zone(spark):
    from tripmart.functions.calendar import calendar_parts

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/New_York", "America/Santiago", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),), (dt.datetime(2026, 9, 6, 0, 15),)],
                                       "t timestamp_ntz")
            parts = df.select(*[c.alias(n) for n, c in calendar_parts("t").items()]).collect()
            assert [(r.day, r.hour, r.minute, r.weekday) for r in parts] == \
                [(8, 2, 30, "Sunday"), (6, 0, 15, "Sunday")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_large_dimensions_are_joined_without_broadcast(spark, sf_small, tmp_path):
    """Above the row limit a dimension is shuffle-joined; results do not change."""
    from tripmart.sources.parquet import read_trips

    trips = read_trips(spark, f"{sf_small}/trips.parquet")
    spark.conf.set("tripmart.broadcastDimensionRows", "10")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        shuffled = build_star(spark, trips, str(tmp_path / "shuffled"))
        shuffled_rows = spark_rows(shuffled.fact)
        printed = io.StringIO()
        with contextlib.redirect_stdout(printed):
            shuffled.fact.explain()
        plan = printed.getvalue()
    finally:
        spark.conf.unset("tripmart.broadcastDimensionRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    broadcast = build_star(spark, trips, str(tmp_path / "broadcast"))
    assert sorted(shuffled_rows) == sorted(spark_rows(broadcast.fact))


def test_approximate_profile_on_empty_and_all_null(spark):
    empty = spark.createDataFrame([], "a double, b string")
    rows = profiling.approx_column_profile(empty).collect()
    assert [(r.column_name, r.null_count, r.null_pct, r.approx_unique_count) for r in rows] == \
        [("a", 0, None, 0.0), ("b", 0, None, 0.0)]
    nulls = spark.createDataFrame([(None, "x"), (None, "y"), (-0.0, "x"), (0.0, None)], "a double, b string")
    got = {r.column_name: (r.null_count, r.null_pct, r.approx_unique_count)
           for r in profiling.approx_column_profile(nulls).collect()}
    assert got == {"a": (2, 50.0, 1.0), "b": (1, 25.0, 2.0)}
