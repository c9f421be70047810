-- The collection table as it is: id, chunk, metadata, embeddings.
SELECT id, chunk, metadata, embeddings FROM collection_rows
