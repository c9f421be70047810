-- Chunk texts held by at least two collection rows, with their sorted ids.
SELECT chunk, count(*) AS n_ids, list_sort(list(id)) AS ids
FROM collection_rows
WHERE chunk IS NOT NULL
GROUP BY chunk
HAVING count(*) > 1
