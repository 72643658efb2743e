"""Reference SQL (DuckDB dialect) for the bronze profiles, over the raw feed
tables ``yellow_trips`` and ``green_trips``. Lineage paths use the default
run root ``/lake/taxi_trips/runs`` and run id ``adhoc``."""

BRONZE_ROW_COUNT_SQL = """
SELECT CAST((SELECT COUNT(*) FROM yellow_trips) + (SELECT COUNT(*) FROM green_trips) AS BIGINT) AS total,
       CAST((SELECT COUNT(*) FROM yellow_trips) AS BIGINT) AS yellow,
       CAST((SELECT COUNT(*) FROM green_trips) AS BIGINT) AS green
"""

BRONZE_SOURCE_FILES_SQL = """
SELECT taxi_category, source_file, CAST(COUNT(*) AS BIGINT) AS rows FROM (
  SELECT 'YELLOW' AS taxi_category, '/lake/taxi_trips/runs/adhoc/landing/yellow/' || landing_file AS source_file FROM yellow_trips
  UNION ALL
  SELECT 'GREEN', '/lake/taxi_trips/runs/adhoc/landing/green/' || landing_file FROM green_trips
) GROUP BY taxi_category, source_file ORDER BY taxi_category, source_file
"""

# First failing silver check of every row of both feeds.
_REASONS = """
reasons AS (
  SELECT 'YELLOW' AS taxi_category, 'yellow' AS feed, landing_file,
         CASE WHEN tpep_pickup_datetime IS NULL THEN 'pickup_null'
              WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_null'
              WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup' END AS reason,
         tpep_pickup_datetime AS pickup
  FROM yellow_trips
  UNION ALL
  SELECT 'GREEN', 'green', landing_file,
         CASE WHEN lpep_pickup_datetime IS NULL THEN 'pickup_null'
              WHEN lpep_dropoff_datetime IS NULL THEN 'dropoff_null'
              WHEN lpep_dropoff_datetime < lpep_pickup_datetime THEN 'dropoff_before_pickup' END,
         lpep_pickup_datetime
  FROM green_trips
)"""

SILVER_REJECTS_SQL = f"""
WITH {_REASONS}
SELECT taxi_category, reason, CAST(COUNT(*) AS BIGINT) AS rows
FROM reasons WHERE reason IS NOT NULL GROUP BY taxi_category, reason ORDER BY taxi_category, reason
"""

SILVER_RECONCILIATION_SQL = f"""
WITH {_REASONS}
SELECT feed, landing_file, CAST(COUNT(*) AS BIGINT) AS bronze_rows,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS silver_rows,
       CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
FROM reasons GROUP BY feed, landing_file ORDER BY feed, landing_file
"""

QUARANTINE_BY_FILE_SQL = f"""
WITH {_REASONS}
SELECT feed, landing_file, reason, CAST(COUNT(*) AS BIGINT) AS rows
FROM reasons WHERE reason IS NOT NULL GROUP BY feed, landing_file, reason ORDER BY feed, landing_file, reason
"""

LATE_ARRIVALS_SQL = f"""
WITH {_REASONS},
k AS (
  SELECT feed,
         CAST(regexp_extract(landing_file, '_tripdata_(\\d+)-(\\d+)\\.parquet$', 1) AS INTEGER) AS file_year,
         CAST(regexp_extract(landing_file, '_tripdata_(\\d+)-(\\d+)\\.parquet$', 2) AS INTEGER) AS file_month,
         CAST(year(pickup) AS INTEGER) AS pickup_year, CAST(month(pickup) AS INTEGER) AS pickup_month
  FROM reasons WHERE reason IS NULL
)
SELECT feed, file_year, file_month, pickup_year, pickup_month, CAST(COUNT(*) AS BIGINT) AS rows
FROM k WHERE file_year <> pickup_year OR file_month <> pickup_month
GROUP BY ALL ORDER BY ALL
"""

TRIP_DUPLICATES_SQL = """
WITH counts AS (
  SELECT 'yellow' AS feed, landing_file, COUNT(*) AS rows FROM yellow_trips GROUP BY landing_file
  UNION ALL
  SELECT 'green', landing_file, COUNT(*) FROM green_trips GROUP BY landing_file
), distincts AS (
  SELECT 'yellow' AS feed, landing_file, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY landing_file
  UNION ALL
  SELECT 'green', landing_file, COUNT(*) FROM (SELECT DISTINCT * FROM green_trips) GROUP BY landing_file
)
SELECT c.feed, c.landing_file, CAST(c.rows AS BIGINT) AS rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(c.rows - d.distinct_rows AS BIGINT) AS extra_copies
FROM counts c JOIN distincts d USING (feed, landing_file)
ORDER BY c.feed, c.landing_file
"""
