-- Each line with its JSON object; null if it is anything else. The members are reversed, so that a lookup
-- finds the last of a repeated key.
WITH parsed AS (SELECT *, if(json_valid(line_text), line_text, NULL)::JSON AS doc FROM review_lines),
objects AS (SELECT * REPLACE (if(json_type(doc) = 'OBJECT', doc, NULL) AS doc) FROM parsed),
members AS (
    SELECT *, [to_json(pair[1]) || ':' || coalesce(pair[2], 'null') FOR pair IN list_zip(json_keys(doc), doc -> '$.*')]
        AS pairs
    FROM objects
)
SELECT * EXCLUDE (pairs)
    REPLACE (if(doc IS NULL, NULL, concat('{', array_to_string(list_reverse(pairs), ','), '}'))::JSON AS doc)
FROM members
