"""Gap-free numbering across many buckets, against a brute-force rank."""

from __future__ import annotations

import random

import pytest

from tripmart.operators.dimensional import build_dimension
from tripmart.operators.ordering import sequence_ids


def test_sequence_ids_across_buckets(spark):
    rng = random.Random(5)
    orders = rng.sample(range(10_000), 700)
    df = spark.createDataFrame([(o,) for o in orders], "o bigint").repartition(5)
    got = {r.o: r.id for r in sequence_ids(df, "o", "id", start=1, width=16).collect()}
    expected = {o: i + 1 for i, o in enumerate(sorted(orders))}
    assert got == expected


def test_sequence_ids_rejects_other_widths(spark):
    df = spark.createDataFrame([(1,)], "o bigint")
    with pytest.raises(ValueError):
        sequence_ids(df, "o", "id", width=10)


def test_location_keys_put_pickups_first_across_buckets(spark, monkeypatch):
    import tripmart.operators.dimensional as dimensional

    # Small buckets: pickup and dropoff order values then span many buckets.
    monkeypatch.setattr(dimensional, "sequence_ids",
                        lambda df, col, name, start=0: sequence_ids(df, col, name, start, width=2))
    rows = [(i, pu, do) for i, (pu, do) in enumerate(
        [(5, 9), (7, 5), (9, 11), (5, 12), (13, 7), (14, 15)])]
    df = spark.createDataFrame(rows, "_row_ord bigint, PULocationID bigint, DOLocationID bigint")
    dim = build_dimension(df, "location_dim").orderBy("location_key").collect()
    assert [r.location_id for r in dim] == [5, 7, 9, 13, 14, 11, 12, 15]
    assert [r.location_key for r in dim] == list(range(1, 9))
