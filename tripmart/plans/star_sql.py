"""Expected-result SQL (DuckDB dialect) for the star queries, used to test them.

Each statement reads the raw ``trips`` table and states the query's result
directly, without surrogate keys: the star queries only group by natural
values and labels, so their results do not depend on key numbering. Money is
summed as integer hundredths and rounded half away from zero with integer
arithmetic, as the Spark jobs do.
"""

# Trips with NaN read as NULL (t), and the warehouse-cleansed rows (c):
# complete rows, one per set of identical rows.
CLEANSED_TRIPS_CTE = """
WITH t AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
         CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS RatecodeID,
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
         CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
         CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
         CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
         CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END
           AS improvement_surcharge,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
         CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END
           AS congestion_surcharge,
         CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END AS airport_fee
  FROM trips
), c AS (
  SELECT DISTINCT * FROM t
  WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    AND tpep_dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
    AND trip_distance IS NOT NULL AND RatecodeID IS NOT NULL
    AND store_and_fwd_flag IS NOT NULL AND PULocationID IS NOT NULL
    AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
    AND extra IS NOT NULL AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL
    AND total_amount IS NOT NULL AND congestion_surcharge IS NOT NULL
    AND airport_fee IS NOT NULL
)
"""

REVENUE_BY_HOUR_WEEKDAY_SQL = CLEANSED_TRIPS_CTE + """
, g AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         dayname(tpep_pickup_datetime) AS weekday,
         COUNT(*) AS n,
         SUM(CAST(round(total_amount * 100) AS BIGINT)) AS st,
         SUM(CAST(round(trip_distance * 100) AS BIGINT)) AS sd
  FROM c GROUP BY 1, 2
)
SELECT hour, weekday, CAST(n AS BIGINT) AS trip_count,
       CAST(st AS DOUBLE) / 100 AS total_revenue,
       CAST(sign(st) * ((2 * abs(st) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_fare_per_trip,
       CAST(sign(sd) * ((2 * abs(sd) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_trip_distance
FROM g ORDER BY weekday, hour
"""

PAYMENT_BREAKDOWN_SQL = CLEANSED_TRIPS_CTE + """
, g AS (
  SELECT CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
              WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
           AS payment_name,
         COUNT(*) AS n,
         SUM(CAST(round(total_amount * 100) AS BIGINT)) AS st,
         SUM(CAST(round(tip_amount * 100) AS BIGINT)) AS stip
  FROM c GROUP BY 1
)
SELECT payment_name, CAST(n AS BIGINT) AS trip_count, CAST(st AS DOUBLE) / 100 AS total_revenue,
       CASE WHEN stip = 0 THEN 'No tipping'
            WHEN stip < 150 * n THEN 'Low tipping'
            WHEN stip BETWEEN 150 * n AND 400 * n THEN 'Moderate tipping'
            ELSE 'High tipping' END AS tipping_behavior
FROM g ORDER BY total_revenue DESC, payment_name NULLS FIRST
"""

TOP_PICKUP_LOCATIONS_SQL = CLEANSED_TRIPS_CTE + """
, g AS (
  SELECT PULocationID AS pickup_location_id, COUNT(*) AS n,
         SUM(CAST(round(total_amount * 100) AS BIGINT)) AS r
  FROM c GROUP BY 1
), w AS (
  SELECT *, SUM(r) OVER () AS total, RANK() OVER (ORDER BY r DESC) AS revenue_rank FROM g
)
SELECT CAST(pickup_location_id AS BIGINT) AS pickup_location_id, CAST(n AS BIGINT) AS trip_count,
       CAST(r AS DOUBLE) / 100 AS revenue,
       CASE WHEN total = 0 THEN NULL ELSE
         CAST(sign(r) * sign(total) * ((2 * abs(10000 * r) + abs(total)) // (2 * abs(total)))
              AS DOUBLE) / 100 END AS pct_of_total_revenue,
       CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM w WHERE revenue_rank <= 10 ORDER BY revenue_rank, pickup_location_id
"""

MONTHLY_REVENUE_TREND_SQL = CLEANSED_TRIPS_CTE + """
, g AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         SUM(CAST(round(total_amount * 100) AS BIGINT)) AS r
  FROM c GROUP BY 1, 2
), w AS (SELECT *, LAG(r) OVER (ORDER BY year, month) AS p FROM g)
SELECT year, month, CAST(r AS DOUBLE) / 100 AS revenue, CAST(p AS DOUBLE) / 100 AS prev_month_revenue,
       CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE
         CAST(sign(r - p) * sign(p) * ((2 * abs(10000 * (r - p)) + abs(p)) // (2 * abs(p)))
              AS DOUBLE) / 100 END AS pct_change_mom
FROM w ORDER BY year, month
"""

VENDOR_RANK_BY_RATE_SQL = CLEANSED_TRIPS_CTE + """
, g AS (
  SELECT CASE RatecodeID WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
              WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated Fare'
              WHEN 6 THEN 'Group Ride' END AS rate_name,
         CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' END
           AS vendor_name,
         COUNT(*) AS n, SUM(CAST(round(total_amount * 100) AS BIGINT)) AS st
  FROM c GROUP BY 1, 2
), a AS (SELECT *, sign(st) * ((2 * abs(st) + n) // (2 * n)) AS avg_units FROM g)
SELECT rate_name, vendor_name, CAST(n AS BIGINT) AS trip_count,
       CAST(avg_units AS DOUBLE) / 100 AS avg_revenue_per_trip,
       CAST(RANK() OVER (PARTITION BY rate_name ORDER BY avg_units DESC) AS INTEGER)
         AS rank_within_rate_type
FROM a ORDER BY rate_name NULLS FIRST, rank_within_rate_type, vendor_name NULLS FIRST
"""

FACT_QUALITY_CHECK_SQL = CLEANSED_TRIPS_CTE + """
, g AS (
  SELECT COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE fare_amount < 0) AS negative_fare_count,
         COUNT(*) FILTER (WHERE trip_distance <= 0) AS zero_distance_count,
         COUNT(*) FILTER (WHERE passenger_count = 0 OR passenger_count IS NULL)
           AS missing_or_zero_passengers,
         COUNT(*) FILTER (WHERE total_amount < fare_amount) AS inconsistent_totals,
         COUNT(*) FILTER (WHERE fare_amount < 0 OR trip_distance <= 0) AS anomalous
  FROM c
)
SELECT CAST(total_rows AS BIGINT) AS total_rows, CAST(negative_fare_count AS BIGINT) AS negative_fare_count,
       CAST(zero_distance_count AS BIGINT) AS zero_distance_count,
       CAST(missing_or_zero_passengers AS BIGINT) AS missing_or_zero_passengers,
       CAST(inconsistent_totals AS BIGINT) AS inconsistent_totals,
       CASE WHEN total_rows = 0 THEN NULL ELSE
         CAST((2 * 100000 * anomalous + total_rows) // (2 * total_rows) AS DOUBLE) / 1000 END
         AS pct_anomalous_rows
FROM g
"""

STAR_TRIP_VIEW_SQL = CLEANSED_TRIPS_CTE + """
SELECT VendorID,
       CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' END
         AS vendor_name,
       tpep_pickup_datetime, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_name,
       PULocationID, DOLocationID, RatecodeID,
       CASE RatecodeID WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated Fare'
            WHEN 6 THEN 'Group Ride' END AS rate_name,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM c
"""

PUBLISHED_ROW_COUNTS_SQL = CLEANSED_TRIPS_CTE + """
SELECT 'payment_dim' AS table_name, CAST(COUNT(DISTINCT payment_type) AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'datetime_dim', CAST(COUNT(DISTINCT tpep_pickup_datetime) AS BIGINT) FROM c
UNION ALL SELECT 'location_dim', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT PULocationID FROM c UNION SELECT DOLocationID FROM c)
UNION ALL SELECT 'vendor_dim', CAST(COUNT(DISTINCT VendorID) AS BIGINT) FROM c
UNION ALL SELECT 'rate_dim', CAST(COUNT(DISTINCT RatecodeID) AS BIGINT) FROM c
UNION ALL SELECT 'fact_table', CAST(COUNT(*) AS BIGINT) FROM c
"""

INTEGRITY_ALL_ZERO_SQL = """
SELECT check_name, CAST(0 AS BIGINT) AS violations FROM (VALUES
  ('payment_dim_keys'), ('payment_dim_values'), ('datetime_dim_keys'), ('datetime_dim_values'),
  ('location_dim_keys'), ('location_dim_values'), ('vendor_dim_keys'), ('vendor_dim_values'),
  ('rate_dim_keys'), ('rate_dim_values'), ('fact_null_keys'), ('fact_dangling_keys'),
  ('fact_row_difference'), ('rejoin_mismatch')) AS v(check_name)
"""
