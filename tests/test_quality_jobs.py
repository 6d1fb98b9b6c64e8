"""Ingest, cleansing and profiling jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from rowcheck import assert_same_rows, duck_views, spark_rows
from tripmart.plans import quality_jobs as Q
from tripmart.plans import quality_sql as S

CASES = [
    ("drop_incomplete_rows", Q.drop_incomplete_rows, S.DROP_INCOMPLETE_ROWS_SQL, False),
    ("drop_missing_required", Q.drop_missing_required, S.DROP_MISSING_REQUIRED_SQL, False),
    ("drop_rule_violations", Q.drop_rule_violations, S.DROP_RULE_VIOLATIONS_SQL, False),
    ("audited_cleanse", Q.audited_cleanse, S.AUDITED_CLEANSE_SQL, False),
    ("cleansing_audit", Q.cleansing_audit, S.CLEANSING_AUDIT_SQL, False),
    ("events_cleansing_audit", Q.events_cleansing_audit, S.EVENTS_CLEANSING_AUDIT_SQL, False),
    ("duplicate_summary", Q.duplicate_summary, S.DUPLICATE_SUMMARY_SQL, False),
    ("lineitem_duplicate_summary", Q.lineitem_duplicate_summary, S.LINEITEM_DUPLICATE_SUMMARY_SQL, False),
    ("violation_summary", Q.violation_summary, S.VIOLATION_SUMMARY_SQL, False),
    ("table_shape", Q.table_shape, S.TABLE_SHAPE_SQL, False),
    ("null_counts", Q.null_counts, S.NULL_COUNTS_SQL, False),
    ("schema_info", Q.schema_info, S.SCHEMA_INFO_SQL, False),
    ("summary_statistics", Q.summary_statistics, S.SUMMARY_STATISTICS_SQL, False),
    ("lineitem_summary_statistics", Q.lineitem_summary_statistics,
     S.LINEITEM_SUMMARY_STATISTICS_SQL, False),
    ("payment_type_counts", Q.payment_type_counts, S.PAYMENT_TYPE_COUNTS_SQL, True),
    ("violations_by_vendor_zone", Q.violations_by_vendor_zone, S.VIOLATIONS_BY_VENDOR_ZONE_SQL, False),
    ("trip_duration_bands", Q.trip_duration_bands, S.TRIP_DURATION_BANDS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_medium, name, job, sql, ordered):
    actual = spark_rows(job(spark, sf_medium))
    expected = duck_views(sf_medium).execute(sql).fetchall()
    assert_same_rows(actual, expected, ordered=ordered)


def test_dedupe_keeps_first_occurrence(spark, sf_medium):
    """Keep-first deduplication agrees with a pandas brute force over the file
    (pandas compares NaN equal to NaN, as NULL equals NULL here)."""
    import pandas as pd

    deduped = Q.dedupe_rows(spark, sf_medium).select("_row_ord").toPandas()
    raw = pd.read_parquet(f"{sf_medium}/trips.parquet")
    first = raw.index[~raw.duplicated(keep="first")]
    assert sorted(deduped["_row_ord"].tolist()) == sorted(first.tolist())


def test_flags_match_rule_counts(spark, sf_medium):
    from pyspark.sql import functions as F

    flags = Q.flag_rule_violations(spark, sf_medium)
    names = [c for c in flags.columns if c != "_row_ord"]
    row = flags.agg(F.count("*"), F.min("_row_ord"), F.max("_row_ord"),
                    *[F.count_if(F.col(c)) for c in names]).collect()[0]
    expected = duck_views(sf_medium).execute(S.FLAG_RULE_VIOLATION_COUNTS_SQL).fetchone()
    n = row[0]
    assert (row[1], row[2]) == (0, n - 1)
    assert tuple(row[3:]) == tuple(expected)
    assert flags.filter(" OR ".join(f"{c} IS NULL" for c in names)).count() == 0
