"""The star queries against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from rowcheck import assert_same_rows, duck_views, spark_rows
from tripmart.plans import star_jobs, star_sql

CASES = [
    ("revenue_by_hour_weekday", star_jobs.revenue_by_hour_weekday,
     star_sql.REVENUE_BY_HOUR_WEEKDAY_SQL, True),
    ("payment_breakdown", star_jobs.payment_breakdown, star_sql.PAYMENT_BREAKDOWN_SQL, True),
    ("top_pickup_locations", star_jobs.top_pickup_locations, star_sql.TOP_PICKUP_LOCATIONS_SQL, True),
    ("monthly_revenue_trend", star_jobs.monthly_revenue_trend, star_sql.MONTHLY_REVENUE_TREND_SQL, True),
    ("vendor_rank_by_rate", star_jobs.vendor_rank_by_rate, star_sql.VENDOR_RANK_BY_RATE_SQL, True),
    ("fact_quality_check", star_jobs.fact_quality_check, star_sql.FACT_QUALITY_CHECK_SQL, False),
    ("star_trip_view", star_jobs.star_trip_view, star_sql.STAR_TRIP_VIEW_SQL, False),
    ("publish_star", star_jobs.publish_star, star_sql.PUBLISHED_ROW_COUNTS_SQL, False),
    ("star_integrity_check", star_jobs.star_integrity_check, star_sql.INTEGRITY_ALL_ZERO_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_star_query_matches_sql(spark, sf_medium, name, job, sql, ordered):
    actual = spark_rows(job(spark, sf_medium))
    expected = duck_views(sf_medium).execute(sql).fetchall()
    assert_same_rows(actual, expected, ordered=ordered)
