-- History rows whose processed_dt lies between 2026-08-01 and 2026-10-31, compared as text.
SELECT id, chunk, metadata, processed_at, processed_dt, embeddings
FROM chunk_history
WHERE processed_dt >= '2026-08-01' AND processed_dt <= '2026-10-31'
