-- Per source and ingest day: ids written, added and dropped since the source's previous day, and rows.
WITH r AS (
  SELECT metadata.source AS source, processed_dt, id
  FROM chunk_history WHERE metadata IS NOT NULL AND id IS NOT NULL
),
days AS (
  SELECT source, processed_dt, count(*) AS rows,
         dense_rank() OVER (PARTITION BY source ORDER BY processed_dt) AS d
  FROM r GROUP BY source, processed_dt
),
ids AS (
  SELECT DISTINCT r.source, days.d, r.id
  FROM r JOIN days ON r.source IS NOT DISTINCT FROM days.source AND r.processed_dt = days.processed_dt
),
added AS (
  SELECT c.source, c.d, count(*) AS ids, count(*) FILTER (WHERE p.id IS NULL) AS added
  FROM ids c LEFT JOIN ids p
    ON p.source IS NOT DISTINCT FROM c.source AND p.d = c.d - 1 AND p.id = c.id
  GROUP BY c.source, c.d
),
dropped AS (
  SELECT p.source, p.d + 1 AS d, count(*) AS dropped
  FROM ids p LEFT JOIN ids c
    ON c.source IS NOT DISTINCT FROM p.source AND c.d = p.d + 1 AND c.id = p.id
  WHERE c.id IS NULL
  GROUP BY p.source, p.d
)
SELECT days.source, days.processed_dt,
       coalesce(added.ids, 0) AS ids,
       coalesce(added.added, 0) AS added,
       CASE WHEN days.d = 1 THEN 0 ELSE coalesce(dropped.dropped, 0) END AS dropped,
       days.rows
FROM days
LEFT JOIN added ON added.source IS NOT DISTINCT FROM days.source AND added.d = days.d
LEFT JOIN dropped ON dropped.source IS NOT DISTINCT FROM days.source AND dropped.d = days.d
