WITH received AS (
    SELECT *, ${stamp} AS settlement_ts,
           region IN (SELECT region_id FROM region_catalog) AS is_listed,
           isfinite(rrp) AND isfinite(totaldemand) AS is_measured
    FROM dispatch_prices
)
SELECT date_trunc('hour', published_at) AS published_hour, count(*) AS received_rows,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (is_listed IS NOT TRUE) AS bad_regions,
       count(DISTINCT message_id) FILTER (settlement_ts IS NULL) AS bad_stamps,
       count(DISTINCT message_id) FILTER (is_measured IS NOT TRUE) AS bad_measures,
       count(DISTINCT message_id) FILTER (
           published_at + INTERVAL 10 HOUR > settlement_ts + INTERVAL 15 MINUTE) AS late_messages
FROM received
GROUP BY ALL
