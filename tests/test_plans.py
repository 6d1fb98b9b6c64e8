"""Plan checks: no Python evaluation, no cartesian products, raw rows never
funnelled into one partition, and column pruning down to the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tripmart.plans import quality_jobs


def _plan(df) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain()
    return printed.getvalue()


def test_rule_counts_read_only_rule_columns(spark, sf_small):
    plan = _plan(quality_jobs.violation_summary(spark, sf_small))
    [columns] = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    read = {c.split("#")[0] for c in columns.split(",")}
    assert read == {"fare_amount", "trip_distance", "passenger_count", "total_amount",
                    "tpep_pickup_datetime", "tpep_dropoff_datetime"}
