-- Distinct history rows occurring at least twice (every column compared, nulls equal).
SELECT id, processed_at, processed_dt, count(*) AS copies
FROM chunk_history
GROUP BY id, chunk, metadata, processed_at, processed_dt, embeddings
HAVING count(*) > 1
