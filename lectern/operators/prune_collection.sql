-- The collection without chunks that their source's newest ingest, one hour at most, no longer produced.
SELECT id, chunk, metadata, embeddings FROM collection_rows c
WHERE NOT coalesce((
  SELECT max(processed_at) FROM chunk_history h WHERE h.metadata.source = c.metadata.source
) IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM chunk_history h WHERE h.id = c.id AND (h.processed_at IS NULL OR h.processed_at >= (
    SELECT max(processed_at) FROM chunk_history s WHERE s.metadata.source = c.metadata.source
  ) - INTERVAL 1 HOUR)
), false)
