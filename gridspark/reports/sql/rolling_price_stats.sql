SELECT region_id, settlement_ts, count(*) OVER week AS intervals_7d,
       avg(price) OVER week AS avg_price_7d, max(price) OVER week AS max_price_7d,
       count(*) FILTER (price > 300) OVER week AS spikes_7d
FROM (${current_intervals})
WINDOW week AS (
    PARTITION BY region_id ORDER BY settlement_ts
    RANGE BETWEEN INTERVAL 168 HOUR - INTERVAL 1 SECOND PRECEDING AND CURRENT ROW)
