"""Expected-result SQL (DuckDB dialect) for the ingest, cleansing and profiling jobs.

Used by the tests to check the Spark jobs. Each statement reads the raw
tables; NaN is read as NULL first, as the Spark sources do.
"""

from tripmart.schema import TRIP_COLUMNS

_TRIP_DOUBLES = [n for n, t in TRIP_COLUMNS if t.simpleString() == "double"]
_TRIP_NAMES = [n for n, _ in TRIP_COLUMNS]

# Trips with NaN read as NULL.
TRIPS_CTE = "WITH t AS (SELECT " + ", ".join(
    f"CASE WHEN isnan({n}) THEN NULL ELSE {n} END AS {n}" if n in _TRIP_DOUBLES else n
    for n in _TRIP_NAMES
) + " FROM trips)\n"

ALL_PRESENT = " AND ".join(f"{n} IS NOT NULL" for n in _TRIP_NAMES)
REQUIRED_PRESENT = ("fare_amount IS NOT NULL AND trip_distance IS NOT NULL "
                     "AND tpep_pickup_datetime IS NOT NULL")

# The six rules, each true on violation and false (never NULL) otherwise.
RULES = [
    ("negative_fare_amount", "fare_amount < 0"),
    ("zero_or_negative_trip_distance", "trip_distance <= 0"),
    ("zero_passenger_count", "passenger_count = 0"),
    ("missing_passenger_count", "passenger_count IS NULL"),
    ("total_less_than_fare", "total_amount < fare_amount"),
    ("dropoff_before_pickup", "tpep_dropoff_datetime < tpep_pickup_datetime"),
]
ANY_VIOLATION = " OR ".join(f"coalesce({cond}, false)" for _, cond in RULES)

DROP_INCOMPLETE_ROWS_SQL = TRIPS_CTE + f"SELECT * FROM t WHERE {ALL_PRESENT}"

DROP_MISSING_REQUIRED_SQL = TRIPS_CTE + f"SELECT * FROM t WHERE {REQUIRED_PRESENT}"

DROP_RULE_VIOLATIONS_SQL = TRIPS_CTE + f"SELECT * FROM t WHERE NOT ({ANY_VIOLATION})"

AUDITED_CLEANSE_SQL = TRIPS_CTE + (
    f"SELECT DISTINCT * FROM t WHERE {REQUIRED_PRESENT} AND NOT ({ANY_VIOLATION})"
)

DEDUPED_ROW_COUNT_SQL = TRIPS_CTE + "SELECT COUNT(*) FROM (SELECT DISTINCT * FROM t)"

FLAG_RULE_VIOLATION_COUNTS_SQL = TRIPS_CTE + "SELECT " + ", ".join(
    f"COUNT(*) FILTER (WHERE coalesce({cond}, false))" for _, cond in RULES
) + " FROM t"


def _audit_sql(source_cte: str, required: str, any_violation: str) -> str:
    return source_cte + f"""
, d AS (SELECT DISTINCT * FROM t),
s AS (
  SELECT (SELECT COUNT(*) FROM t) AS starting_rows,
         (SELECT COUNT(*) FROM d) AS distinct_rows,
         (SELECT COUNT(*) FROM d WHERE NOT ({required})) AS null_rows,
         (SELECT COUNT(*) FROM d WHERE ({required}) AND ({any_violation})) AS anomaly_rows
)
SELECT CAST(starting_rows AS BIGINT) AS starting_rows,
       CAST(starting_rows - distinct_rows AS BIGINT) AS duplicates_removed,
       CAST(null_rows AS BIGINT) AS null_rows_removed,
       CAST(anomaly_rows AS BIGINT) AS anomaly_rows_removed,
       CAST(distinct_rows - null_rows - anomaly_rows AS BIGINT) AS final_rows,
       CAST(starting_rows - (distinct_rows - null_rows - anomaly_rows) AS BIGINT)
         AS total_rows_removed,
       CASE WHEN starting_rows = 0 THEN 0.0 ELSE CAST(
         (2 * 10000 * (starting_rows - (distinct_rows - null_rows - anomaly_rows)) + starting_rows)
         // (2 * starting_rows) AS DOUBLE) / 100 END AS pct_rows_removed,
       CASE WHEN starting_rows = 0 THEN 100.0 ELSE CAST(10000 -
         (2 * 10000 * (starting_rows - (distinct_rows - null_rows - anomaly_rows)) + starting_rows)
         // (2 * starting_rows) AS DOUBLE) / 100 END AS pct_rows_retained
FROM s
"""


CLEANSING_AUDIT_SQL = _audit_sql(TRIPS_CTE, REQUIRED_PRESENT, ANY_VIOLATION)

_EVENTS_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in
                               ["event_id", "ts", "user_id", "event_type", "value", "props"])
EVENTS_CLEANSING_AUDIT_SQL = _audit_sql(
    "WITH t AS (SELECT event_id, ts, user_id, event_type, "
    "CASE WHEN isnan(value) THEN NULL ELSE value END AS value, props FROM events)\n",
    _EVENTS_PRESENT, "false",
)


def _duplicate_sql(source_cte: str) -> str:
    return source_cte + """
, s AS (SELECT (SELECT COUNT(*) FROM t) AS n, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM t)) AS d)
SELECT CAST(n - d AS BIGINT) AS exact_duplicate_rows,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST((2 * 100000 * (n - d) + n) // (2 * n) AS DOUBLE) / 1000 END
         AS exact_duplicate_pct
FROM s
"""


DUPLICATE_SUMMARY_SQL = _duplicate_sql(TRIPS_CTE)

LINEITEM_DUPLICATE_SUMMARY_SQL = _duplicate_sql(
    "WITH t AS (SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
                for c in ["l_quantity", "l_extendedprice", "l_discount", "l_tax"])
    + ", l_returnflag, l_linestatus, l_shipdate FROM lineitem)\n"
)

VIOLATION_SUMMARY_SQL = TRIPS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule_name, CAST(COUNT(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT)"
    f" AS violation_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST((2 * 100000 * COUNT(*) FILTER"
    f" (WHERE coalesce({cond}, false)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 1000 END"
    f" AS violation_pct FROM t"
    for name, cond in RULES
)

TABLE_SHAPE_SQL = TRIPS_CTE + f"""
SELECT 'raw' AS stage, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(19 AS BIGINT) AS column_count,
       CAST(19 * COUNT(*) AS BIGINT) AS cell_count FROM t
UNION ALL
SELECT 'complete', CAST(COUNT(*) AS BIGINT), CAST(19 AS BIGINT), CAST(19 * COUNT(*) AS BIGINT)
FROM t WHERE {ALL_PRESENT}
"""

NULL_COUNTS_SQL = TRIPS_CTE + "\nUNION ALL\n".join(
    [f"SELECT 'raw' AS stage, '{n}' AS column_name, "
     f"CAST(COUNT(*) FILTER (WHERE {n} IS NULL) AS BIGINT) AS null_count FROM t" for n in _TRIP_NAMES]
    + [f"SELECT 'complete', '{n}', CAST(COUNT(*) FILTER (WHERE {n} IS NULL) AS BIGINT) "
       f"FROM t WHERE {ALL_PRESENT}" for n in _TRIP_NAMES]
)

SCHEMA_INFO_SQL = TRIPS_CTE + "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{n}' AS column_name, '{t.simpleString()}' "
    f"AS data_type, CAST(COUNT({n}) AS BIGINT) AS non_null_count FROM t"
    for i, (n, t) in enumerate(TRIP_COLUMNS)
)


def _stats_sql(source_cte: str, cols: list[str]) -> str:
    return source_cte + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, "
        f"AVG(CAST({c} AS DOUBLE)) AS mean, "
        f"CASE WHEN COUNT({c}) < 2 THEN NULL ELSE STDDEV_SAMP(CAST({c} AS DOUBLE)) END AS std, "
        f"CAST(MIN({c}) AS DOUBLE) AS min, "
        f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, "
        f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, "
        f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, "
        f"CAST(MAX({c}) AS DOUBLE) AS max FROM t"
        for c in cols
    )


_TRIP_NUMERIC = [n for n, t in TRIP_COLUMNS if t.simpleString() in ("bigint", "double")]
SUMMARY_STATISTICS_SQL = _stats_sql(TRIPS_CTE, _TRIP_NUMERIC)

LINEITEM_SUMMARY_STATISTICS_SQL = _stats_sql(
    "WITH t AS (SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
                for c in ["l_quantity", "l_extendedprice", "l_discount", "l_tax"])
    + " FROM lineitem)\n",
    ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
     "l_discount", "l_tax"],
)

PAYMENT_TYPE_COUNTS_SQL = TRIPS_CTE + f"""
SELECT payment_type, CAST(COUNT(*) AS BIGINT) AS count FROM t
WHERE {ALL_PRESENT}
GROUP BY payment_type ORDER BY count DESC, payment_type
"""

VIOLATIONS_BY_VENDOR_ZONE_SQL = TRIPS_CTE + (
    "SELECT VendorID, PULocationID, CAST(COUNT(*) AS BIGINT) AS trip_rows, "
    + ", ".join(f"CAST(COUNT(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT) AS {name}"
                for name, cond in RULES)
    + f", CAST(COUNT(*) FILTER (WHERE {ANY_VIOLATION}) AS BIGINT) AS any_violation_rows"
    + " FROM t GROUP BY VendorID, PULocationID"
)

_DURATION = "date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)"
_BANDS = [
    ("negative", f"{_DURATION} < 0"),
    ("zero", f"{_DURATION} = 0"),
    ("under_1_minute", f"{_DURATION} >= 1 AND {_DURATION} < 60"),
    ("1_to_60_minutes", f"{_DURATION} >= 60 AND {_DURATION} < 3600"),
    ("1_to_24_hours", f"{_DURATION} >= 3600 AND {_DURATION} < 86400"),
    ("over_24_hours", f"{_DURATION} >= 86400"),
    ("missing", f"{_DURATION} IS NULL"),
]
TRIP_DURATION_BANDS_SQL = TRIPS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS band, CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS trip_rows, "
    f"CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST((2 * 10000 * COUNT(*) FILTER (WHERE {cond}) + COUNT(*)) "
    f"// (2 * COUNT(*)) AS DOUBLE) / 100 END AS share_pct FROM t"
    for name, cond in _BANDS
)
