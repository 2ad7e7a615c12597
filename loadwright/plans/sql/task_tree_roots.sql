WITH RECURSIVE links AS (
  SELECT t.task_key,
         CASE WHEN regexp_full_match(trim(t.parent_task_key), '[0-9]{1,18}') AND EXISTS (SELECT 1 FROM etl_task p WHERE p.task_key = TRY_CAST(trim(t.parent_task_key) AS BIGINT))
              THEN TRY_CAST(trim(t.parent_task_key) AS BIGINT) END AS parent
  FROM etl_task t
),
walk AS (
  SELECT task_key, task_key AS cur, 0 AS depth FROM links
  UNION ALL
  SELECT w.task_key, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.task_key = w.cur
  WHERE l.parent IS NOT NULL AND w.depth <= (SELECT COUNT(*) FROM links)
),
ends AS (
  SELECT w.task_key, w.cur, w.depth FROM walk w JOIN links l ON l.task_key = w.cur WHERE l.parent IS NULL
)
SELECT l.task_key, e.cur AS root_task_key, CAST(e.depth AS INTEGER) AS depth
FROM links l LEFT JOIN ends e ON e.task_key = l.task_key
