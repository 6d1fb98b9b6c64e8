"""Trip-record schema, code lists and business rules.

These are the taxi defaults. Every operator takes column names and code lists
as parameters, so the same code serves other flat tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names and Spark types of a monthly trip file, in file order.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

TRIP_COLUMN_NAMES: list[str] = [name for name, _ in TRIP_COLUMNS]

# The columns of sample trip files, which lack the flag and the surcharges.
SAMPLE_COLUMNS: list[str] = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

# Bookkeeping column: 0-based position of a row in input order
# (files by name, then row position). Never part of the data columns.
ORDINAL = "_row_ord"

# Payment codes and their labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Meter vendor codes and their names.
VENDOR_LABELS = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
}

# Rate codes (stored as doubles) and their names.
RATE_LABELS = {
    1.0: "Standard Rate",
    2.0: "JFK",
    3.0: "Newark",
    4.0: "Nassau/Westchester",
    5.0: "Negotiated Fare",
    6.0: "Group Ride",
}

# Columns that must be present for a trip row to be usable; when none of
# them exists in a table, every column is required instead.
REQUIRED_COLUMNS = ["fare_amount", "trip_distance", "tpep_pickup_datetime"]

# Money columns summed and averaged exactly as integer hundredths.
MONEY_SCALE = 2
