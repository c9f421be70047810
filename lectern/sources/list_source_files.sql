-- Every landed file with its name, lower-cased extension and MD5 content digest.
SELECT
  path,
  regexp_extract(path, '[^/]*$') AS file_name,
  CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0
       THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$'))
       ELSE '' END AS extension,
  length,
  modificationTime,
  md5(content) AS content_md5
FROM raw_files
