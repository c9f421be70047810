-- File names shared by at least two distinct landed paths.
SELECT file_name, count(*) AS n_paths, list_sort(list(path)) AS paths
FROM (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name FROM raw_files)
GROUP BY file_name
HAVING count(*) > 1
