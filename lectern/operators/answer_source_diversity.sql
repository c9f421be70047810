-- Per question with hits: exact top-3 hits, distinct sources among them, share of the most frequent source.
WITH q AS (
  SELECT query_id, query_embedding AS v FROM questions
  WHERE coalesce(len(query_embedding) = 64
    AND list_bool_and(list_transform(query_embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))), false)
),
d AS (
  SELECT q.query_id, c.id, c.metadata.source AS source,
         list_sum(list_transform(list_zip(q.v, c.embeddings),
                  lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
  FROM q, collection_rows c
),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM d),
per_source AS (SELECT query_id, source, count(*) AS n FROM r WHERE rank <= 3 GROUP BY query_id, source)
SELECT query_id, sum(n)::BIGINT AS hits, count(*)::BIGINT AS distinct_sources, max(n) / sum(n) AS top_source_share
FROM per_source GROUP BY query_id
