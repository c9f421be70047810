-- Landed files that cannot be parsed, with the first matching reason.
-- A PDF is unreadable when it lacks the %PDF- header or does not end with %%EOF
-- (optionally followed by white space); hex digits keep the byte test exact.
WITH named AS (
  SELECT path, length, content, regexp_extract(path, '[^/]*$') AS name FROM raw_files
),
typed AS (
  SELECT *, CASE WHEN strpos(name, '.') > 0 THEN lower(regexp_extract(name, '[^.]*$')) ELSE '' END AS ext
  FROM named
)
SELECT path, reason FROM (
  SELECT path,
    CASE
      WHEN length = 0 THEN 'empty'
      WHEN ext NOT IN ('txt', 'html', 'htm', 'pdf') THEN 'unsupported'
      WHEN ext IN ('txt', 'html', 'htm') AND try(decode(content)) IS NULL THEN 'encoding'
      WHEN ext = 'pdf' AND NOT (
        regexp_matches(hex(content), '^((09|0A|0C|0D|20)*)255044462D')
        AND regexp_matches(hex(content), '^(..)*2525454F46(09|0A|0B|0C|0D|20)*$')
      ) THEN 'unreadable'
    END AS reason
  FROM typed
) WHERE reason IS NOT NULL
