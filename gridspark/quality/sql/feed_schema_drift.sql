WITH responses AS (FROM feed_responses WHERE http_status = 200 AND body IS NOT NULL),
headers AS (
    SELECT region_id, fetched_at, names,
           string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')[1] AS header,
           ['REGION', 'SETTLEMENTDATE', 'TOTALDEMAND', 'RRP', 'PERIODTYPE'] AS expected
    FROM (${files_of_responses})
),
layouts AS (
    SELECT *, [list_position(names, n) FOR n IN expected IF n IN names] AS places,
           array_to_string([n FOR n IN expected IF n NOT IN names], ',') AS missing,
           array_to_string([n FOR n IN names IF n <> '' AND n NOT IN expected], ',') AS extra
    FROM headers
)
SELECT header, coalesce(missing, '') AS missing_columns, coalesce(extra, '') AS extra_columns,
       places <> list_sort(places) AS is_reordered,
       count(*) AS responses, count(DISTINCT region_id) AS regions,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM layouts
GROUP BY ALL
