-- Signed feature hashing of each question's word tokens into 64 buckets, L2-normalised.
WITH tokens AS (
  SELECT query_id, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS tok
  FROM questions WHERE query IS NOT NULL
),
hashed AS (
  SELECT query_id,
         (('0x' || substr(md5(tok), 1, 8))::UBIGINT % 64)::INTEGER AS bucket,
         CASE WHEN ('0x' || substr(md5(tok), 9, 1))::INTEGER % 2 = 0 THEN 1.0 ELSE -1.0 END AS sign
  FROM tokens
),
buckets AS (
  SELECT query_id, bucket, sum(sign) AS v FROM hashed GROUP BY query_id, bucket
),
norms AS (
  SELECT query_id, sqrt(sum(v * v)) AS n FROM buckets GROUP BY query_id
),
dense AS (
  SELECT q.query_id, b.i AS bucket,
         coalesce(bk.v / nullif(nr.n, 0), 0.0) AS v
  FROM questions q
  CROSS JOIN range(64) b(i)
  LEFT JOIN buckets bk ON bk.query_id = q.query_id AND bk.bucket = b.i
  LEFT JOIN norms nr ON nr.query_id = q.query_id
  WHERE q.query IS NOT NULL
)
SELECT query_id, list(v::FLOAT ORDER BY bucket) AS embedding FROM dense GROUP BY query_id
UNION ALL
SELECT query_id, NULL AS embedding FROM questions WHERE query IS NULL
