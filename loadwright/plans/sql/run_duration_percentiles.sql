WITH d AS (
  SELECT task_name, CAST(epoch_us(execution_stop_date) - epoch_us(execution_start_date) AS DOUBLE) / 1e6 AS s
  FROM etl_task WHERE execution_stop_date IS NOT NULL AND execution_stop_date >= execution_start_date
),
r AS (SELECT task_name, s, row_number() OVER (PARTITION BY task_name ORDER BY s) AS rn, COUNT(*) OVER (PARTITION BY task_name) AS n FROM d)
SELECT task_name, MAX(n) AS runs,
       MIN(s) FILTER (WHERE rn >= ceil(n * 50 / 100.0)) AS p50_seconds,
       MIN(s) FILTER (WHERE rn >= ceil(n * 95 / 100.0)) AS p95_seconds,
       MAX(s) AS max_seconds
FROM r GROUP BY task_name
