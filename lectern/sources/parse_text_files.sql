-- One 'text' item per piece of each valid UTF-8 .txt file cut at every line feed.
WITH named AS (
  SELECT path, content, regexp_extract(path, '[^/]*$') AS name FROM raw_files
  WHERE length > 0 AND lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) = 'txt'
    AND strpos(regexp_extract(path, '[^/]*$'), '.') > 0
),
decoded AS (
  SELECT path, regexp_replace(name, '\.[^.]*$', '') AS title,
         regexp_replace(try(decode(content)), '^' || chr(65279), '') AS body
  FROM named WHERE try(decode(content)) IS NOT NULL
),
pieces AS (SELECT path, title, string_split(body, chr(10)) AS parts FROM decoded)
SELECT path, title, (generate_subscripts(parts, 1) - 1)::INTEGER AS item_index, 'text' AS label, unnest(parts) AS text
FROM pieces
