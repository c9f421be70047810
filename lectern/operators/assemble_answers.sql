-- One answer record per question: its exact top-3 hits nested in rank order as
-- {text, similarity}, an empty list without hits; processed_at is the run time
-- 2027-01-04T08:00:00 UTC as ISO text.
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
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM d),
nested AS (
  SELECT query_id, list({'text': chunk, 'similarity': distance} ORDER BY rank) AS results
  FROM r WHERE rank <= 3 GROUP BY query_id
)
SELECT questions.query_id, '2027-01-04T08:00:00.000000' AS processed_at, questions.query,
       coalesce(nested.results, []) AS results
FROM questions LEFT JOIN nested ON nested.query_id = questions.query_id
