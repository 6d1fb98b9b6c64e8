"""Expected-result SQL (DuckDB dialect) for the jobs over trips, used to test them."""

from tripmart.operators.corrections import TRIP_KEY
from tripmart.operators.dimensional import FACT_MEASURES
from tripmart.plans.quality_sql import ALL_PRESENT, ANY_VIOLATION, AUDITED_CLEANSE_SQL, REQUIRED_PRESENT, TRIPS_CTE
from tripmart.plans.report_sql import CSV_TRIP_INGEST_SQL
from tripmart.plans.star_sql import CLEANSED_TRIPS_CTE
from tripmart.schema import SAMPLE_COLUMNS, TRIP_COLUMN_NAMES

_KEY = ", ".join(TRIP_KEY)
_CLEAN = f"clean AS ({AUDITED_CLEANSE_SQL})"

TRIP_CORRECTIONS_SQL = f"""
{TRIPS_CTE}, numbered AS (SELECT *, row_number() OVER () AS pos FROM t),
versions AS (SELECT {_KEY}, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM t) GROUP BY ALL),
ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY {_KEY}) AS submissions,
         row_number() OVER (PARTITION BY {_KEY} ORDER BY pos DESC) AS latest
  FROM numbered
)
SELECT {", ".join(f"r.{c}" for c in TRIP_COLUMN_NAMES)}, r.submissions, v.versions
FROM ranked r JOIN versions v ON {" AND ".join(f"r.{c} IS NOT DISTINCT FROM v.{c}" for c in TRIP_KEY)}
WHERE latest = 1
"""

FARE_OUTLIERS_SQL = f"""
WITH {_CLEAN}, units AS (
  SELECT *, CAST(round(fare_amount * 100) AS BIGINT) AS f, CAST(round(trip_distance * 100) AS BIGINT) AS d FROM clean
), places AS (
  SELECT PULocationID, RatecodeID, list_sort(list(f)) AS fs, list_sort(list(d)) AS ds, COUNT(*) - 1 AS m
  FROM units GROUP BY ALL
), quartiles AS (
  SELECT PULocationID, RatecodeID,
         4 * fs[m // 4 + 1] + (fs[(m + 3) // 4 + 1] - fs[m // 4 + 1]) * (m % 4) AS f1,
         4 * fs[3 * m // 4 + 1] + (fs[(3 * m + 3) // 4 + 1] - fs[3 * m // 4 + 1]) * (3 * m % 4) AS f3,
         4 * ds[m // 4 + 1] + (ds[(m + 3) // 4 + 1] - ds[m // 4 + 1]) * (m % 4) AS d1,
         4 * ds[3 * m // 4 + 1] + (ds[(3 * m + 3) // 4 + 1] - ds[3 * m // 4 + 1]) * (3 * m % 4) AS d3
  FROM places
)
SELECT * FROM (
  SELECT u.VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, u.PULocationID, DOLocationID, u.RatecodeID,
         trip_distance, fare_amount, NOT (4 * f BETWEEN 4 * f1 - 3 * f3 AND 4 * f3 - 3 * f1) AS unusual_fare,
         NOT (4 * d BETWEEN 4 * d1 - 3 * d3 AND 4 * d3 - 3 * d1) AS unusual_distance
  FROM units u JOIN quartiles q ON u.PULocationID = q.PULocationID AND u.RatecodeID IS NOT DISTINCT FROM q.RatecodeID
) WHERE unusual_fare OR unusual_distance
"""

ZONE_HOUR_BALANCE_SQL = f"""
WITH {_CLEAN}, moves AS (
  SELECT PULocationID AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS o, 0 AS i FROM clean
  UNION ALL SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM clean
), hours AS (
  SELECT location_id, hour_start, CAST(SUM(o) AS BIGINT) AS departures, CAST(SUM(i) AS BIGINT) AS arrivals
  FROM moves GROUP BY ALL
)
SELECT *, arrivals - departures AS net_arrivals,
       CAST(SUM(arrivals - departures) OVER (PARTITION BY location_id ORDER BY hour_start) AS BIGINT)
FROM hours
"""

TRIP_ARCHIVE_SQL = f"""
WITH {_CLEAN}
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trip_count,
       CAST(coalesce(SUM(CAST(round(total_amount * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_revenue
FROM clean GROUP BY 1
"""

ZONE_PAIR_FLOWS_SQL = f"""
{CLEANSED_TRIPS_CTE}
SELECT PULocationID, DOLocationID, COUNT(*), CAST(SUM(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100
FROM c GROUP BY 1, 2
"""

# The feed and measures of every row that both feeds load into one star.
COMBINED_FEED_MEASURES_SQL = f"""
{CLEANSED_TRIPS_CTE}, parsed AS ({CSV_TRIP_INGEST_SQL}),
text_rows AS (SELECT * FROM parsed WHERE {ALL_PRESENT} EXCEPT SELECT * FROM c)
SELECT 'trips', {", ".join(FACT_MEASURES)} FROM c
UNION ALL SELECT 'trip_text', {", ".join(FACT_MEASURES)} FROM text_rows
"""

ZONE_REVENUE_SQL = f"""
WITH {_CLEAN}
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime), COUNT(*),
       CAST(coalesce(SUM(CAST(round(total_amount * 100) AS BIGINT)), 0) AS DOUBLE) / 100
FROM clean GROUP BY 1, 2
"""

# The sample layout's columns of all trips, cleaned by themselves, without their row numbers.
SAMPLE_LAYOUT_REPORT_SQL = f"""
{TRIPS_CTE}
SELECT c.*, CAST(hour(tpep_pickup_datetime) AS INTEGER), payment_name
FROM (SELECT DISTINCT {", ".join(SAMPLE_COLUMNS)} FROM t) c LEFT JOIN payment_lookup l USING (payment_type)
WHERE {REQUIRED_PRESENT} AND NOT ({ANY_VIOLATION})
"""

# Every moment at which an hour's number of trips can rise, with the trips under way at it.
TAXIS_IN_USE_SQL = f"""
WITH {_CLEAN}, trips_once AS (
  SELECT DISTINCT {_KEY} FROM clean WHERE tpep_pickup_datetime < tpep_dropoff_datetime
), parts AS (
  SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e, unnest(generate_series(
    date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
  FROM trips_once
), moments AS (SELECT DISTINCT h, greatest(s, h) AS m FROM parts),
counts AS (SELECT m.h, m.m, COUNT(*) AS n FROM moments m JOIN parts p ON m.h = p.h AND p.s <= m.m AND p.e > m.m GROUP BY ALL),
peaks AS (SELECT h, n, m, row_number() OVER (PARTITION BY h ORDER BY n DESC, m) AS r FROM counts),
means AS (
  SELECT h, SUM(epoch(least(e, h + INTERVAL 1 HOUR)) - epoch(greatest(s, h))) / 3600 AS mean_taxis FROM parts GROUP BY h
)
SELECT h, n, m, mean_taxis FROM peaks JOIN means USING (h) WHERE r = 1
"""
