-- uses: json_lines
WITH declared_keys AS (
    SELECT unnest([
        'user_id', 'asin', 'parent_asin', 'reviewer_name', 'text', 'title', 'rating', 'timestamp', 'helpful_vote',
        'verified_purchase', 'images'
    ]) AS json_key, true AS listed
), members AS (
    SELECT json_key, json_type(doc, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT doc, unnest(list_distinct(json_keys(doc))) AS json_key FROM json_lines)
)
SELECT json_key, listed IS TRUE AS declared, count(*) FILTER (kind <> 'NULL') AS filled_lines,
       count(*) FILTER (kind = 'NULL') AS null_lines, (SELECT count(doc) FROM json_lines) - count(kind) AS absent_lines
FROM members FULL JOIN declared_keys USING (json_key)
GROUP BY json_key, listed
