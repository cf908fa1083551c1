-- The category of every file name.
WITH names AS (
    SELECT file_name, string_split(if(ends_with(file_name, '.gz'), left(file_name, -3), file_name), '/')[-1] AS base
    FROM (SELECT file_name FROM file_downloads UNION SELECT file_name FROM file_ledger)
), stems AS (
    SELECT file_name, if(contains(ltrim(base, '.'), '.'), left(base, -strpos(reverse(base), '.')), base) AS stem
    FROM names
)
SELECT file_name, if(stem = '', 'unknown', lower(replace(stem, 'meta_', ''))) AS category FROM stems
