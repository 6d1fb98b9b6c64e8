"""Expected-result SQL (DuckDB dialect) for the report, ingest and export jobs."""

from tripmart.plans.quality_sql import RULES, TRIPS_CTE, ANY_VIOLATION, REQUIRED_PRESENT
from tripmart.schema import TRIP_COLUMNS

# Audited cleansed rows (a) over trips with NaN read as NULL (t).
_AUDITED_CTE = TRIPS_CTE + (
    f", a AS (SELECT DISTINCT * FROM t WHERE {REQUIRED_PRESENT} AND NOT ({ANY_VIOLATION}))\n"
)

REVENUE_PIVOT_SQL = _AUDITED_CTE + """
, l AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
              WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS label,
         CAST(round(total_amount * 100) AS BIGINT) AS units
  FROM a
), k AS (SELECT * FROM l WHERE label IS NOT NULL),
hours AS (SELECT DISTINCT hour FROM k), labels AS (SELECT DISTINCT label FROM k),
sums AS (SELECT hour, label, SUM(units) AS units FROM k GROUP BY hour, label),
cells AS (
  SELECT h.hour, b.label, coalesce(s.units, 0) AS units
  FROM hours h CROSS JOIN labels b LEFT JOIN sums s ON s.hour = h.hour AND s.label = b.label
)
SELECT hour, label AS column_name, CAST(units AS DOUBLE) / 100 AS amount FROM cells
UNION ALL
SELECT hour, 'Grand Total', CAST(SUM(units) AS DOUBLE) / 100 FROM cells GROUP BY hour
"""

TRIP_REPORT_SQL = _AUDITED_CTE + (
    "SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour FROM a"
)

PARQUET_TO_CSV_EXPORT_SQL = TRIPS_CTE + "SELECT * FROM t"


def _pct(part: str, whole: str, places: int) -> str:
    scale = 100 * 10**places
    return (f"CASE WHEN {whole} = 0 THEN 0.0 ELSE CAST((2 * {scale} * ({part}) + {whole}) "
            f"// (2 * {whole}) AS DOUBLE) / {10**places} END")


def _quality_report_sql(source_cte: str) -> str:
    """The 24 report rows over the rows ``t`` defined by ``source_cte``."""
    return source_cte + f"""
, d AS (SELECT DISTINCT * FROM t),
m AS (
  SELECT (SELECT COUNT(*) FROM t) AS n,
         (SELECT COUNT(*) FROM d) AS nd,
         (SELECT COUNT(*) FROM d WHERE NOT ({REQUIRED_PRESENT})) AS nulls,
         (SELECT COUNT(*) FROM d WHERE ({REQUIRED_PRESENT}) AND ({ANY_VIOLATION})) AS anomalies,
         {", ".join(f"(SELECT COUNT(*) FROM t WHERE coalesce({cond}, false)) AS v_{name}"
                    for name, cond in RULES)}
), f AS (SELECT *, nd - nulls - anomalies AS final FROM m)
SELECT 'shape' AS section, 'rows' AS measure, CAST(n AS DOUBLE) AS value FROM f
UNION ALL SELECT 'shape', 'columns', 19.0 FROM f
UNION ALL SELECT 'duplicates', 'exact_duplicate_rows', CAST(n - nd AS DOUBLE) FROM f
UNION ALL SELECT 'duplicates', 'exact_duplicate_pct', {_pct("n - nd", "n", 3)} FROM f
""" + "".join(
        f"UNION ALL SELECT '{name}', 'violation_count', CAST(v_{name} AS DOUBLE) FROM f\n"
        f"UNION ALL SELECT '{name}', 'violation_pct', {_pct(f'v_{name}', 'n', 3)} FROM f\n"
        for name, _ in RULES
    ) + f"""
UNION ALL SELECT 'cleansing', 'starting_rows', CAST(n AS DOUBLE) FROM f
UNION ALL SELECT 'cleansing', 'duplicates_removed', CAST(n - nd AS DOUBLE) FROM f
UNION ALL SELECT 'cleansing', 'null_rows_removed', CAST(nulls AS DOUBLE) FROM f
UNION ALL SELECT 'cleansing', 'anomaly_rows_removed', CAST(anomalies AS DOUBLE) FROM f
UNION ALL SELECT 'cleansing', 'final_rows', CAST(final AS DOUBLE) FROM f
UNION ALL SELECT 'cleansing', 'total_rows_removed', CAST(n - final AS DOUBLE) FROM f
UNION ALL SELECT 'cleansing', 'pct_rows_removed', {_pct("n - final", "n", 2)} FROM f
UNION ALL SELECT 'cleansing', 'pct_rows_retained', 100.0 - {_pct("n - final", "n", 2)} FROM f
"""


QUALITY_REPORT_SQL = _quality_report_sql(TRIPS_CTE)


def _field(name: str, type_name: str) -> tuple[str, str]:
    """(parsed value, acceptable) SQL for one text column of trip_text."""
    text = f"regexp_replace(CAST({name} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    missing = f"({name} IS NULL OR {text} IN ('', 'NaN'))"
    if type_name == "bigint":
        value = f"CASE WHEN regexp_matches({text}, '^[+-]?[0-9]+$') THEN TRY_CAST({text} AS BIGINT) END"
    elif type_name == "double":
        value = (f"CASE WHEN regexp_matches({text}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
                 f"THEN TRY_CAST({text} AS DOUBLE) END")
    elif type_name == "timestamp_ntz":
        value = (f"CASE WHEN regexp_matches({text}, "
                 f"'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
                 f"THEN TRY_CAST(replace({text}, 'T', ' ') AS TIMESTAMP) END")
    else:
        value = f"CASE WHEN regexp_matches({text}, '^[YyNn]$') THEN upper({text}) END"
    return (f"CASE WHEN {missing} THEN NULL ELSE {value} END",
            f"({missing} OR ({value}) IS NOT NULL)")


_PARSED = [(n, *_field(n, t.simpleString())) for n, t in TRIP_COLUMNS]

CSV_TRIP_INGEST_SQL = (
    "SELECT " + ", ".join(f"{v} AS {n}" for n, v, _ in _PARSED) + " FROM trip_text WHERE "
    + " AND ".join(ok for _, _, ok in _PARSED)
)

CSV_REJECTED_COUNT_SQL = (
    "SELECT COUNT(*) FROM trip_text WHERE NOT (" + " AND ".join(ok for _, _, ok in _PARSED) + ")"
)

CSV_QUALITY_REPORT_SQL = _quality_report_sql(
    "WITH t AS (" + CSV_TRIP_INGEST_SQL + ")\n"
) + (
    "UNION ALL SELECT 'ingest', 'input_rows', CAST(COUNT(*) AS DOUBLE) FROM trip_text\n"
    "UNION ALL SELECT 'ingest', 'rejected_rows', CAST((" + CSV_REJECTED_COUNT_SQL + ") AS DOUBLE)\n"
)

__all__ = ["CSV_QUALITY_REPORT_SQL", "CSV_REJECTED_COUNT_SQL", "CSV_TRIP_INGEST_SQL",
           "PARQUET_TO_CSV_EXPORT_SQL", "QUALITY_REPORT_SQL", "REVENUE_PIVOT_SQL", "TRIP_REPORT_SQL"]
