"""Streaming star load, quality monitor and dimension merge against the batch star."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcheck import assert_same_rows, spark_rows
from tripmart.operators.dimensional import DIMENSION_SPECS
from tripmart.schema import ORDINAL, TRIP_COLUMN_NAMES, TRIP_SCHEMA
from tripmart.streaming import incremental
from tripmart.streaming.incremental import DIMENSIONS, IncrementalStar


def _split_files(sf_small: str, folder: str, parts: int) -> list[str]:
    """Cut the trip file into consecutive row ranges, one file each (test input)."""
    raw = pd.read_parquet(os.path.join(sf_small, "trips.parquet"))
    size = -(-len(raw) // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"trips-{i:03d}.parquet")
        raw.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        paths.append(path)
    return paths


def expected_location_keys(files: list[str]) -> dict[int, int]:
    """Location keys by hand: file by file, new pickup zones first, over each file's complete rows."""
    keys: dict[int, int] = {}
    for path in files:
        rows = pd.read_parquet(path).dropna()
        for zone in [*rows["PULocationID"], *rows["DOLocationID"]]:
            keys.setdefault(zone, len(keys) + 1)
    return keys


def _trips(spark, *codes):
    """Made-up trips, in this order, with these payment, vendor and rate codes; equal codes make equal trips."""
    day = dt.datetime(2026, 1, 5, 8)
    rows = []
    for place, (payment, vendor, rate) in enumerate(codes):
        known = {"payment_type": payment, "VendorID": vendor, "RatecodeID": rate, "store_and_fwd_flag": "N",
                 "tpep_pickup_datetime": day, "tpep_dropoff_datetime": day, "PULocationID": 4, "DOLocationID": 5}
        rows.append((*[known.get(c, 1.0) for c in TRIP_COLUMN_NAMES], place))
    return spark.createDataFrame(rows, T.StructType([*TRIP_SCHEMA, T.StructField(ORDINAL, T.LongType())]))


def test_code_dimensions_come_from_the_combinations_of_codes(spark, tmp_path, monkeypatch):
    built, build = [], incremental.build_dimension

    def counted(rows, name, *args, **named):
        built.append((name, rows.count()))
        return build(rows, name, *args, **named)

    monkeypatch.setattr(incremental, "build_dimension", counted)
    star = IncrementalStar(spark, str(tmp_path / "state"))
    trips = _trips(spark, (2, 1, 1.0), (2, 1, 1.0), (None, 7, 7.0), (1, 2, 1.0), (2, 2, 5.0))
    later = trips.withColumn("tpep_dropoff_datetime", F.expr("tpep_dropoff_datetime + interval 1 minute"))
    star.apply(trips.union(later.withColumn(ORDINAL, F.col(ORDINAL) + 5)), 0)
    assert dict(built) == {"payment_dim": 3, "vendor_dim": 3, "rate_dim": 3, "datetime_dim": 6, "location_dim": 6}
    star.apply(_trips(spark, (3, 1, 1.0), (2, 1, 1.0), (1, 6, 5.0), (3, 1, None)), 1)
    star.apply(trips.filter("false"), 2)

    def keys(name):
        return {value: key for key, value in spark_rows(star.dimension(name).select(*DIMENSION_SPECS[name]))}

    assert keys("payment_dim") == {2: 1, 1: 2, 3: 3}
    assert keys("vendor_dim") == {1: 1, 2: 2, 6: 3}
    assert keys("rate_dim") == {1.0: 1, 5.0: 2}
    assert star.fact().count() == 8


def test_first_batch_is_read_once(spark, tmp_path):
    taken = spark.sparkContext.accumulator(0)

    def take(_):
        taken.add(1)
        return True

    trips = _trips(spark, (2, 1, 1.0), (2, 1, 1.0), (None, 7, 7.0), (1, 2, 1.0))
    star = IncrementalStar(spark, str(tmp_path / "state"))
    star.apply(trips.filter(F.udf(take, "boolean").asNondeterministic()(ORDINAL)), 0)
    assert taken.value == 4
    star.apply(trips, 0)  # again, as after a failure
    next_day = _trips(spark, (3, 1, 1.0)).withColumn(
        "tpep_pickup_datetime", F.expr("tpep_pickup_datetime + interval 1 day"))
    star.apply(trips.unionByName(next_day.withColumn(ORDINAL, F.lit(4).cast("bigint"))), 1)
    assert star.fact().count() == 3
    assert [sorted(r.asDict()[DIMENSION_SPECS[n][0]] for r in star.dimension(n).collect()) for n in DIMENSIONS] == [
        [1, 2, 3], [1, 2], [1, 2], [1, 2], [1]]
