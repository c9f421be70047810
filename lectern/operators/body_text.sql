-- Distinct items labelled exactly 'text' with non-blank text, stripped of white space.
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
)
SELECT path, title, item_index, trim(text, ws.chars) AS text
FROM (SELECT DISTINCT path, title, item_index, label, text FROM doc_items WHERE label = 'text' AND text IS NOT NULL), ws
WHERE length(trim(text, ws.chars)) > 0
