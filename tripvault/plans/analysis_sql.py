"""Reference SQL (DuckDB dialect) for the analyses, over the raw feed tables
``yellow_trips`` and ``green_trips``. Tests compare each analysis with its
statement; every statement spells out the silver derivation itself.

Means of amounts are computed exactly in integer cents: the mean is rounded
half up to 6 places, then half up to cents, as Spark's decimal average does.
"""

# Silver rows derived from both feeds: first non-null pickup / drop-off, both
# present, drop-off not before pickup; date parts from the wall-clock value.
SILVER_CTE = """
silver AS (
  SELECT CAST(VendorID AS BIGINT) AS VendorId,
         CAST(passenger_count AS DOUBLE) AS PassengerCount,
         CAST(total_amount AS DECIMAL(18,2)) AS TotalAmount,
         tpep_pickup_datetime AS PickupDateTime,
         tpep_dropoff_datetime AS DropOffDateTime,
         'YELLOW' AS TaxiCategory,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS PickupYear,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS PickupMonth,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS PickupHour
  FROM yellow_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
  UNION ALL
  SELECT CAST(VendorID AS BIGINT), CAST(passenger_count AS DOUBLE),
         CAST(total_amount AS DECIMAL(18,2)),
         lpep_pickup_datetime, lpep_dropoff_datetime, 'GREEN',
         CAST(year(lpep_pickup_datetime) AS INTEGER),
         CAST(month(lpep_pickup_datetime) AS INTEGER),
         CAST(hour(lpep_pickup_datetime) AS INTEGER)
  FROM green_trips
  WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
    AND lpep_dropoff_datetime >= lpep_pickup_datetime
)"""

# Valid bronze rows with zone columns (for the zone analyses).
VALID_TRIPS_CTE = """
valid AS (
  SELECT 'YELLOW' AS taxi_category, CAST(PULocationID AS BIGINT) AS PULocationID,
         CAST(DOLocationID AS BIGINT) AS DOLocationID, total_amount,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour
  FROM yellow_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
  UNION ALL
  SELECT 'GREEN', CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), total_amount,
         CAST(hour(lpep_pickup_datetime) AS INTEGER)
  FROM green_trips
  WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
    AND lpep_dropoff_datetime >= lpep_pickup_datetime
)"""

# Exact mean in cents: s = sum of cents, n = rows -> decimal(19,2).
_MEAN_FROM_CENTS = """CAST(CAST(sign(s) * ((abs(sign(s) * ((abs(s) * 20000 + n) // (2 * n))) + 5000) // 10000)
       AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(19,2))"""

AVG_TOTAL_BY_MONTH_SQL = f"""
WITH {SILVER_CTE},
g AS (
  SELECT PickupYear, PickupMonth, COUNT(*) AS n,
         SUM(CAST(TotalAmount * 100 AS HUGEINT)) AS s
  FROM silver WHERE TaxiCategory = 'YELLOW' GROUP BY PickupYear, PickupMonth
)
SELECT PickupYear, PickupMonth, CAST(n AS BIGINT) AS TotalVendors,
       {_MEAN_FROM_CENTS} AS AvgTotalAmount
FROM g ORDER BY PickupYear, PickupMonth
"""

AVG_TOTAL_BY_MONTH_SINCE_SQL = f"""
WITH {SILVER_CTE},
g AS (
  SELECT PickupYear, PickupMonth, COUNT(*) AS n,
         SUM(CAST(TotalAmount * 100 AS HUGEINT)) AS s
  FROM silver WHERE TaxiCategory = 'YELLOW' AND PickupYear >= 2023
  GROUP BY PickupYear, PickupMonth
)
SELECT PickupYear, PickupMonth, {_MEAN_FROM_CENTS} AS AvgTotalAmount
FROM g ORDER BY PickupYear, PickupMonth
"""

AVG_TOTAL_BY_MONTH_CATEGORY_SQL = f"""
WITH {SILVER_CTE},
g AS (
  SELECT TaxiCategory, PickupYear, PickupMonth, COUNT(*) AS n,
         SUM(CAST(TotalAmount * 100 AS HUGEINT)) AS s
  FROM silver GROUP BY TaxiCategory, PickupYear, PickupMonth
)
SELECT TaxiCategory, PickupYear, PickupMonth, CAST(n AS BIGINT) AS trips,
       {_MEAN_FROM_CENTS} AS AvgTotalAmount
FROM g ORDER BY TaxiCategory, PickupYear, PickupMonth
"""

AVG_TOTAL_BY_HOUR_CATEGORY_SQL = f"""
WITH {SILVER_CTE},
g AS (
  SELECT TaxiCategory, PickupHour, COUNT(*) AS n,
         SUM(CAST(TotalAmount * 100 AS HUGEINT)) AS s
  FROM silver WHERE PickupYear = 2023 AND PickupMonth = 5
  GROUP BY TaxiCategory, PickupHour
)
SELECT TaxiCategory, PickupHour, CAST(n AS BIGINT) AS trips,
       {_MEAN_FROM_CENTS} AS AvgTotalAmount
FROM g ORDER BY TaxiCategory, PickupHour
"""

AVG_PASSENGERS_BY_HOUR_SQL = f"""
WITH {SILVER_CTE}
SELECT PickupHour, ROUND(AVG(PassengerCount), 2) AS AvgPassengerCount
FROM silver WHERE PickupYear = 2023 AND PickupMonth = 5
GROUP BY PickupHour ORDER BY PickupHour
"""

AVG_PASSENGERS_BY_HOUR_YELLOW_SQL = f"""
WITH {SILVER_CTE}
SELECT PickupHour, ROUND(AVG(PassengerCount), 2) AS AvgPassengerCount
FROM silver WHERE TaxiCategory = 'YELLOW' AND PickupYear = 2023 AND PickupMonth = 5
GROUP BY PickupHour ORDER BY PickupHour
"""

AVG_PASSENGERS_BY_HOUR_CATEGORY_SQL = f"""
WITH {SILVER_CTE}
SELECT PickupHour,
       ROUND(AVG(CASE WHEN TaxiCategory = 'YELLOW' THEN PassengerCount END), 2) AS YELLOW,
       ROUND(AVG(CASE WHEN TaxiCategory = 'GREEN' THEN PassengerCount END), 2) AS GREEN
FROM silver WHERE PickupYear = 2023 AND PickupMonth = 5
GROUP BY PickupHour ORDER BY PickupHour
"""

TRIPS_BY_HOUR_CATEGORY_SQL = f"""
WITH {SILVER_CTE}
SELECT PickupHour,
       CAST(SUM(CASE WHEN TaxiCategory = 'YELLOW' THEN 1 ELSE 0 END) AS BIGINT) AS YELLOW,
       CAST(SUM(CASE WHEN TaxiCategory = 'GREEN' THEN 1 ELSE 0 END) AS BIGINT) AS GREEN
FROM silver WHERE PickupYear = 2023 AND PickupMonth = 2
GROUP BY PickupHour ORDER BY PickupHour
"""

TRIPS_BY_MONTH_CATEGORY_SQL = f"""
WITH {SILVER_CTE}
SELECT PickupYear, PickupMonth,
       CAST(SUM(CASE WHEN TaxiCategory = 'YELLOW' THEN 1 ELSE 0 END) AS BIGINT) AS YELLOW,
       CAST(SUM(CASE WHEN TaxiCategory = 'GREEN' THEN 1 ELSE 0 END) AS BIGINT) AS GREEN
FROM silver GROUP BY PickupYear, PickupMonth ORDER BY PickupYear, PickupMonth
"""

ROWS_BY_PARTITION_SQL = f"""
WITH {SILVER_CTE}
SELECT TaxiCategory, PickupYear, PickupMonth, CAST(COUNT(*) AS BIGINT) AS total_rows
FROM silver GROUP BY TaxiCategory, PickupYear, PickupMonth
ORDER BY PickupYear, PickupMonth, TaxiCategory
"""

DISTINCT_VENDORS_BY_MONTH_SQL = f"""
WITH {SILVER_CTE}
SELECT TaxiCategory, PickupYear, PickupMonth,
       CAST(COUNT(DISTINCT VendorId) AS BIGINT) AS vendors, CAST(COUNT(*) AS BIGINT) AS trips
FROM silver GROUP BY TaxiCategory, PickupYear, PickupMonth
ORDER BY TaxiCategory, PickupYear, PickupMonth
"""

TRIPS_BY_YEAR_MONTH_HOUR_SQL = f"""
WITH {SILVER_CTE}
SELECT TaxiCategory, PickupYear, PickupMonth, PickupHour, CAST(COUNT(*) AS BIGINT) AS trips
FROM silver GROUP BY TaxiCategory, PickupYear, PickupMonth, PickupHour
ORDER BY TaxiCategory, PickupYear, PickupMonth, PickupHour
"""

AVG_PASSENGERS_BY_MONTH_CATEGORY_SQL = f"""
WITH {SILVER_CTE}
SELECT TaxiCategory, PickupYear, PickupMonth,
       ROUND(AVG(PassengerCount), 2) AS AvgPassengerCount,
       CAST(COUNT(PassengerCount) AS BIGINT) AS known
FROM silver GROUP BY TaxiCategory, PickupYear, PickupMonth
ORDER BY TaxiCategory, PickupYear, PickupMonth
"""

TRIP_DURATION_BY_HOUR_SQL = f"""
WITH {SILVER_CTE},
d AS (
  SELECT TaxiCategory, PickupHour,
         (epoch_us(DropOffDateTime) - epoch_us(PickupDateTime)) / 60000000.0 AS minutes
  FROM silver WHERE PickupYear = 2023 AND PickupMonth = 5
)
SELECT TaxiCategory, PickupHour, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(AVG(minutes) AS DOUBLE) AS avg_minutes, CAST(MAX(minutes) AS DOUBLE) AS max_minutes
FROM d GROUP BY TaxiCategory, PickupHour ORDER BY TaxiCategory, PickupHour
"""

OUT_OF_PERIOD_ROWS_SQL = f"""
WITH {SILVER_CTE}
SELECT TaxiCategory, PickupYear, PickupMonth, CAST(COUNT(*) AS BIGINT) AS rows
FROM silver
WHERE PickupYear * 12 + PickupMonth < 2023 * 12 + 1 OR PickupYear * 12 + PickupMonth > 2023 * 12 + 12
GROUP BY TaxiCategory, PickupYear, PickupMonth
ORDER BY TaxiCategory, PickupYear, PickupMonth
"""

ZERO_DURATION_TRIPS_SQL = f"""
WITH {SILVER_CTE}
SELECT TaxiCategory, PickupYear, PickupMonth,
       CAST(SUM(CASE WHEN DropOffDateTime = PickupDateTime THEN 1 ELSE 0 END) AS BIGINT) AS zero_trips,
       CAST(COUNT(*) AS BIGINT) AS trips
FROM silver GROUP BY TaxiCategory, PickupYear, PickupMonth
HAVING SUM(CASE WHEN DropOffDateTime = PickupDateTime THEN 1 ELSE 0 END) > 0
ORDER BY TaxiCategory, PickupYear, PickupMonth
"""

REFUND_TRIPS_BY_MONTH_SQL = f"""
WITH {SILVER_CTE}
SELECT TaxiCategory, PickupYear, PickupMonth,
       CAST(SUM(CASE WHEN TotalAmount < 0 THEN 1 ELSE 0 END) AS BIGINT) AS refunds,
       CAST(SUM(CASE WHEN TotalAmount < 0 THEN TotalAmount END) AS DECIMAL(28,2)) AS refund_total,
       ROUND(SUM(CASE WHEN TotalAmount < 0 THEN 1 ELSE 0 END) / COUNT(*), 4) AS share
FROM silver GROUP BY TaxiCategory, PickupYear, PickupMonth
HAVING SUM(CASE WHEN TotalAmount < 0 THEN 1 ELSE 0 END) > 0
ORDER BY TaxiCategory, PickupYear, PickupMonth
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
WITH {SILVER_CTE},
g AS (SELECT TaxiCategory, PassengerCount, COUNT(*) AS trips FROM silver GROUP BY TaxiCategory, PassengerCount)
SELECT TaxiCategory, PassengerCount, CAST(trips AS BIGINT) AS trips,
       ROUND(trips / SUM(trips) OVER (PARTITION BY TaxiCategory), 4) AS share
FROM g ORDER BY TaxiCategory, PassengerCount NULLS FIRST
"""

VENDOR_TRIPS_BY_MONTH_SQL = f"""
WITH {SILVER_CTE},
g AS (SELECT TaxiCategory, PickupYear, PickupMonth, VendorId, COUNT(*) AS trips
      FROM silver GROUP BY TaxiCategory, PickupYear, PickupMonth, VendorId)
SELECT TaxiCategory, PickupYear, PickupMonth, VendorId, CAST(trips AS BIGINT) AS trips,
       ROUND(trips / SUM(trips) OVER (PARTITION BY TaxiCategory, PickupYear, PickupMonth), 4) AS share
FROM g ORDER BY TaxiCategory, PickupYear, PickupMonth, VendorId
"""

# Exact mean of amounts held in micro-units: s = sum, n = rows -> double, 2 places.
_MEAN_FROM_MICROS = """CAST(sign(s) * ((2 * abs(s) + n * 10000) // (2 * n * 10000)) AS DOUBLE) / 100"""

TRIPS_BY_PICKUP_ZONE_SQL = f"""
WITH {VALID_TRIPS_CTE},
g AS (
  SELECT taxi_category, PULocationID, COUNT(*) AS n,
         SUM(CAST(ROUND(total_amount * 1000000) AS HUGEINT)) AS s
  FROM valid GROUP BY taxi_category, PULocationID
)
SELECT taxi_category, PULocationID, CAST(n AS BIGINT) AS trips, {_MEAN_FROM_MICROS} AS avg_total
FROM g ORDER BY taxi_category, PULocationID
"""

TOP_ZONE_PAIRS_SQL = f"""
WITH {VALID_TRIPS_CTE},
g AS (SELECT taxi_category, PULocationID, DOLocationID, COUNT(*) AS trips
      FROM valid GROUP BY taxi_category, PULocationID, DOLocationID),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY taxi_category
                ORDER BY trips DESC, PULocationID, DOLocationID) AS rnk,
             SUM(trips) OVER (PARTITION BY taxi_category) AS total
      FROM g)
SELECT taxi_category, CAST(rnk AS INTEGER) AS rank, PULocationID, DOLocationID,
       CAST(trips AS BIGINT) AS trips, ROUND(trips / total, 4) AS share
FROM r WHERE rnk <= 20 ORDER BY taxi_category, rank
"""

# Valid trips of both feeds with their charges and payment type.
_VALID_CHARGES_CTE = """
valid_charges AS (
  SELECT 'YELLOW' AS taxi_category, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, total_amount,
         fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
           + COALESCE(congestion_surcharge, 0) + COALESCE(Airport_fee, 0) AS charges,
         CAST(payment_type AS BIGINT) AS payment_type, tip_amount
  FROM yellow_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
  UNION ALL
  SELECT 'GREEN', CAST(year(lpep_pickup_datetime) AS INTEGER), CAST(month(lpep_pickup_datetime) AS INTEGER),
         total_amount,
         fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
           + COALESCE(congestion_surcharge, 0) + COALESCE(ehail_fee, 0),
         CAST(payment_type AS BIGINT), tip_amount
  FROM green_trips
  WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
    AND lpep_dropoff_datetime >= lpep_pickup_datetime
)"""

FARE_COMPONENT_MISMATCH_SQL = f"""
WITH {_VALID_CHARGES_CTE}
SELECT taxi_category, pickup_year, pickup_month, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(*) FILTER (WHERE abs(total_amount - charges) > 0.005) AS BIGINT) AS mismatched,
       ROUND(COUNT(*) FILTER (WHERE abs(total_amount - charges) > 0.005) / COUNT(*), 4) AS share
FROM valid_charges GROUP BY ALL ORDER BY ALL
"""

PAYMENT_TYPE_MIX_SQL = f"""
WITH {_VALID_CHARGES_CTE},
g AS (
  SELECT taxi_category, payment_type, COUNT(*) AS n,
         SUM(CAST(ROUND(tip_amount * 1000000) AS HUGEINT)) AS s
  FROM valid_charges GROUP BY taxi_category, payment_type
)
SELECT taxi_category, payment_type, CAST(n AS BIGINT) AS trips,
       ROUND(n / SUM(n) OVER (PARTITION BY taxi_category), 4) AS share,
       {_MEAN_FROM_MICROS} AS avg_tip
FROM g ORDER BY taxi_category, payment_type NULLS FIRST
"""

TRIP_PLAUSIBILITY_SQL = """
WITH v AS (
  SELECT 'YELLOW' AS taxi_category, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
         trip_distance, CAST(passenger_count AS DOUBLE) AS passenger_count
  FROM yellow_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
  UNION ALL
  SELECT 'GREEN', lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, passenger_count
  FROM green_trips
  WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
    AND lpep_dropoff_datetime >= lpep_pickup_datetime
), k AS (
  SELECT taxi_category, CAST(year(pickup) AS INTEGER) AS pickup_year, CAST(month(pickup) AS INTEGER) AS pickup_month,
         trip_distance AS d, (epoch_us(dropoff) - epoch_us(pickup)) / 3600000000.0 AS h, passenger_count AS p
  FROM v
)
SELECT taxi_category, pickup_year, pickup_month, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(*) FILTER (WHERE d = 0) AS BIGINT) AS zero_distance,
       CAST(COUNT(*) FILTER (WHERE d > 100.0) AS BIGINT) AS over_max_miles,
       CAST(COUNT(*) FILTER (WHERE h > 0 AND d > 100.0 * h) AS BIGINT) AS over_max_mph,
       CAST(COUNT(*) FILTER (WHERE p = 0) AS BIGINT) AS zero_passengers
FROM k GROUP BY ALL ORDER BY ALL
"""
