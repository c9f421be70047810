-- Per processed_dt: rows, distinct ids, distinct sources, rows whose vector is not 64 finite floats.
SELECT
  processed_dt,
  count(*) AS rows,
  count(DISTINCT id) AS distinct_ids,
  count(DISTINCT metadata.source) AS sources,
  count(*) FILTER (WHERE NOT coalesce(
      len(embeddings) = 64
      AND list_bool_and(list_transform(embeddings, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))),
      false)) AS bad_vectors
FROM chunk_history
GROUP BY processed_dt
