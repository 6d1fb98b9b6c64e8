"""The strict text-feed parser on each kind of hand edit.

The field values are made up for the test: spreadsheet artefacts, junk
tokens, padding and an impossible date.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tripmart.sources.text import accepted_rows, parse_trip_text, rejected_rows

COLUMNS = [("PULocationID", T.LongType()), ("fare_amount", T.DoubleType()),
           ("tpep_pickup_datetime", T.TimestampNTZType()), ("store_and_fwd_flag", T.StringType())]


def _parse(spark, rows):
    df = spark.createDataFrame(rows, "PULocationID string, fare_amount string, "
                                     "tpep_pickup_datetime string, store_and_fwd_flag string")
    return parse_trip_text(df, COLUMNS)


@pytest.mark.parametrize("row,expected", [
    (("132", "17.48", "2026-01-17 10:08:52", "N"), (132, 17.48, dt.datetime(2026, 1, 17, 10, 8, 52), "N")),
    ((" 132 ", " -76.83", "2026-01-17T10:08:52", "y"), (132, -76.83, dt.datetime(2026, 1, 17, 10, 8, 52), "Y")),
    (("", "NaN", None, ""), (None, None, None, None)),
    (("7", ".5", "2026-02-28 23:59:59", "n"), (7, 0.5, dt.datetime(2026, 2, 28, 23, 59, 59), "N")),
])
def test_accepted_values(spark, row, expected):
    parsed = _parse(spark, [row])
    got = [tuple(r) for r in accepted_rows(parsed, COLUMNS).collect()]
    assert got == [expected]


@pytest.mark.parametrize("row,failing", [
    (("n/a", "1", "2026-01-01 00:00:00", "N"), "PULocationID"),
    (("１２", "1", "2026-01-01 00:00:00", "N"), "PULocationID"),
    (("1.0", "1", "2026-01-01 00:00:00", "N"), "PULocationID"),
    (("1", "1,234.50", "2026-01-01 00:00:00", "N"), "fare_amount"),
    (("1", "12.5.3", "2026-01-01 00:00:00", "N"), "fare_amount"),
    (("1", "NULL", "2026-01-01 00:00:00", "N"), "fare_amount"),
    (("1", "-", "2026-01-01 00:00:00", "N"), "fare_amount"),
    (("1", "1e3", "2026-01-01 00:00:00", "N"), "fare_amount"),
    (("1", "1", "2026-02-30 10:00:00", "N"), "tpep_pickup_datetime"),
    (("1", "1", "2026-1-5 10:00:00", "N"), "tpep_pickup_datetime"),
    (("1", "1", "2026-01-01 00:00:00", "maybe"), "store_and_fwd_flag"),
    (("?", "?", "?", "?"), "PULocationID"),
])
def test_rejected_rows_name_the_first_failing_column(spark, row, failing):
    parsed = _parse(spark, [row])
    assert accepted_rows(parsed, COLUMNS).count() == 0
    [rejected] = rejected_rows(parsed).collect()
    assert rejected["_failed_column"] == failing
    assert tuple(rejected[c] for c, _ in COLUMNS) == row
