"""Reference SQL (DuckDB dialect) for the request checks that need no period
parsing, over ``run_requests``."""

RUN_ID_RESOLVE_SQL = """
SELECT request_id,
       CASE WHEN run_id IS NOT NULL AND run_id <> '' THEN run_id
            ELSE CAST(job_run_id AS VARCHAR) END AS effective_run_id,
       CASE WHEN run_id IS NOT NULL AND run_id <> '' THEN 'run_id'
            WHEN job_run_id IS NOT NULL THEN 'job_run_id' ELSE 'none' END AS source
FROM run_requests ORDER BY request_id
"""

RUN_RESTARTS_SQL = """
WITH r AS (
  SELECT CASE WHEN run_id IS NOT NULL AND run_id <> '' THEN run_id
              ELSE CAST(job_run_id AS VARCHAR) END AS effective_run_id,
         requested_at, date_from, date_to, datasets
  FROM run_requests
)
SELECT effective_run_id, CAST(COUNT(*) AS BIGINT) AS requests, MIN(requested_at) AS first_at,
       MAX(requested_at) AS last_at,
       CAST(COUNT(DISTINCT (date_from, date_to, datasets)) AS BIGINT) AS variants,
       COUNT(DISTINCT (date_from, date_to, datasets)) > 1 AS conflict
FROM r WHERE effective_run_id IS NOT NULL
GROUP BY effective_run_id HAVING COUNT(*) >= 2 ORDER BY effective_run_id
"""

FEED_LIST_CHECK_SQL = """
WITH items AS (
  SELECT request_id, datasets, string_split(datasets, ',') AS parts FROM run_requests
), checked AS (
  SELECT request_id,
         CASE WHEN datasets IS NULL THEN ['yellow', 'green']
              ELSE list_filter(['yellow', 'green'], lambda f: list_contains(parts, f)) END AS feeds,
         CASE WHEN datasets IS NULL THEN CAST([] AS VARCHAR[])
              ELSE list_filter(parts, lambda x, i: x NOT IN ('yellow', 'green') AND list_position(parts, x) = i) END AS unknown
  FROM items
)
SELECT request_id, feeds, unknown, len(unknown) = 0 AND len(feeds) > 0 AS ok
FROM checked ORDER BY request_id
"""
