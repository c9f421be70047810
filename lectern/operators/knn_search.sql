-- Exact top-3 collection rows per question with a valid vector, by squared Euclidean distance, ties by id.
WITH q AS (
  SELECT query_id, query_embedding AS v FROM questions
  WHERE coalesce(len(query_embedding) = 64
    AND list_bool_and(list_transform(query_embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))), false)
),
d AS (
  SELECT q.query_id, c.id, c.chunk,
         list_sum(list_transform(list_zip(q.v, c.embeddings),
                  lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
  FROM q, collection_rows c
),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM d)
SELECT query_id, rank::INTEGER AS rank, id, chunk, distance FROM r WHERE rank <= 3
