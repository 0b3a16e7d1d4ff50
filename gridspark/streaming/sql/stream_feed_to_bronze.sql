WITH responses AS (FROM feed_responses),
files AS (
    SELECT * FROM (${files_of_responses}) WHERE status = 'loaded'
    QUALIFY row_number() OVER (
        PARTITION BY region_id, source_month ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT region_id, source_month, fetch_id, count(_ingested_at) AS row_count, sum(rrp) AS rrp_sum,
       max(${stamp}) AS last_stamp
FROM (SELECT region_id, source_month, fetch_id FROM files)
LEFT JOIN (${bronze_of_files}) USING (region_id, source_month)
GROUP BY region_id, source_month, fetch_id
