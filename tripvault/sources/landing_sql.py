"""Reference SQL (DuckDB dialect) for the landing listing checks over
``landing_files``, with the run root ``/lake/taxi_trips/runs``."""

# Files directly in a feed folder of a run's landing folder, split into parts.
_DIRECT = r"""
direct AS (
  SELECT path, length,
         regexp_extract(path, '^/lake/taxi_trips/runs/([^/]+)/landing/([^/]+)/([^/]+)$', 1) AS run_id,
         regexp_extract(path, '^/lake/taxi_trips/runs/([^/]+)/landing/([^/]+)/([^/]+)$', 2) AS feed,
         regexp_extract(path, '^/lake/taxi_trips/runs/([^/]+)/landing/([^/]+)/([^/]+)$', 3) AS name
  FROM landing_files
)"""

_READ = """(feed IN ('yellow', 'green') AND name LIKE '%.parquet'
            AND NOT starts_with(name, '.') AND NOT starts_with(name, '_'))"""

LANDING_INVENTORY_SQL = f"""
WITH {_DIRECT}
SELECT run_id, feed,
       CAST(ROW_NUMBER() OVER (PARTITION BY run_id, feed ORDER BY path) - 1 AS INTEGER) AS pos,
       path, length
FROM direct WHERE {_READ}
ORDER BY path
"""

LANDING_AUDIT_SQL = rf"""
WITH {_DIRECT}
SELECT path,
       NULLIF(regexp_extract(path, '^/lake/taxi_trips/runs/([^/]+)/', 1), '') AS run_id,
       NULLIF(regexp_extract(path, '/landing/([^/]+)/', 1), '') AS feed,
       COALESCE({_READ}, FALSE) AS read_by_bronze,
       COALESCE(feed IN ('yellow', 'green')
                AND regexp_full_match(name, '([a-z]+)_tripdata_[0-9]{{4}}-(0[1-9]|1[0-2])\.parquet')
                AND regexp_extract(name, '^([a-z]+)_tripdata_', 1) = feed, FALSE) AS planned_name,
       length = 0 AS empty,
       NOT COALESCE({_READ}, FALSE) AS stray
FROM direct ORDER BY path
"""

LANDING_TODO_SQL = """
WITH runs AS (
  SELECT DISTINCT regexp_extract(path, '^/lake/taxi_trips/runs/([^/]+)/', 1) AS run_id
  FROM landing_files WHERE regexp_matches(path, '^/lake/taxi_trips/runs/[^/]+/')
), months AS (
  SELECT CAST(m AS INTEGER) AS month FROM range(1, 13) t(m)
), feeds AS (SELECT * FROM (VALUES ('yellow'), ('green')) f(feed)),
wanted AS (
  SELECT run_id, feed, 2023 AS year, month,
         feed || '_tripdata_2023-' || lpad(CAST(month AS VARCHAR), 2, '0') || '.parquet' AS file_name
  FROM runs, feeds, months
)
SELECT run_id, feed, CAST(year AS INTEGER) AS year, month, file_name
FROM wanted w
WHERE NOT EXISTS (
  SELECT 1 FROM landing_files l
  WHERE l.path = '/lake/taxi_trips/runs/' || w.run_id || '/landing/' || w.feed || '/' || w.file_name)
ORDER BY run_id, feed, year, month
"""
