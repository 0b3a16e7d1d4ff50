WITH stored AS (
    SELECT region_id, max(${stamp}) FILTER (isfinite(rrp) AND isfinite(totaldemand)) AS last_stamp
    FROM price_and_demand GROUP BY region_id
),
attempts AS (
    SELECT region_id, fetched_at, http_status IS DISTINCT FROM 200 AS failed,
           max(fetched_at) FILTER (http_status = 200) OVER (PARTITION BY region_id) AS success_at
    FROM feed_responses
)
SELECT region_id, last_stamp,
       date_diff('second', last_stamp, max(last_stamp) OVER ()) // 60 AS lag_minutes,
       coalesce(lag_minutes > 1440, true) AS is_stale,
       count(fetched_at) AS requests,
       count(*) FILTER (failed) AS failed_requests,
       max(success_at) AS last_success_at,
       count(*) FILTER (failed AND (success_at IS NULL OR fetched_at > success_at))
           AS failures_since_success
FROM stored FULL JOIN attempts USING (region_id)
GROUP BY region_id, last_stamp
