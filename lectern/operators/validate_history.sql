-- Every history row failing a check, with the first failing reason.
SELECT id, processed_at, processed_dt, reason FROM (
  SELECT id, processed_at, processed_dt,
    CASE
      WHEN id IS NULL THEN 'null_id'
      WHEN processed_at IS NULL THEN 'null_time'
      WHEN chunk IS NULL THEN 'null_chunk'
      WHEN metadata IS NULL THEN 'null_metadata'
      WHEN NOT coalesce(len(embeddings) = 64
           AND list_bool_and(list_transform(embeddings, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))), false)
        THEN 'bad_vector'
      WHEN metadata.chunk_size IS NULL OR metadata.chunk_size <> length(chunk) THEN 'size_mismatch'
      WHEN processed_dt IS NULL
           OR processed_dt <> strftime(make_timestamp(epoch_us(processed_at)), '%Y-%m-%d') THEN 'date_mismatch'
    END AS reason
  FROM chunk_history
) WHERE reason IS NOT NULL
