-- Per source, current chunks whose newest logged vector is by another model than the new one.
WITH current AS (
  SELECT id, metadata.source AS source FROM chunk_history WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY processed_at DESC NULLS LAST, processed_dt DESC NULLS LAST) = 1
), models AS (
  SELECT id, bool_or(model <> 'text-embed-2') AS other
  FROM (SELECT * FROM vector_log QUALIFY rank() OVER (PARTITION BY id ORDER BY written_at DESC) = 1)
  GROUP BY id
)
SELECT source, count(*) AS chunks, count(*) FILTER (other) AS old_chunks, count(*) FILTER (other IS NULL) AS unlogged
FROM current LEFT JOIN models USING (id) GROUP BY source
