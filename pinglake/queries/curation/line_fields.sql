-- The non-blank staged lines with their field names and values, last first; null unless the line is a JSON object.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS doc
    FROM staged_lines WHERE NOT regexp_full_match(line_text, '[ \t]*')
)
SELECT *, list_reverse(json_keys(doc)) AS names, list_reverse(json_extract(doc, '$.*')) AS vals FROM objects
