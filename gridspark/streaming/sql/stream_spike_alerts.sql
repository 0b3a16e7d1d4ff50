WITH stamps AS (
    SELECT region_id, settlement_ts, max(rrp_aud_mwh) AS price, min(published_at) AS published_at,
           (settlement_ts - INTERVAL 30 MINUTE
            <= lag(settlement_ts) OVER (PARTITION BY region_id ORDER BY settlement_ts))
           IS NOT TRUE AS starts
    FROM (${usable_messages})
    WHERE is_price_spike
    GROUP BY region_id, settlement_ts
)
SELECT region_id, min(settlement_ts) AS started_at, max(settlement_ts) AS ended_at,
       count(*) AS spike_intervals, max(price) AS max_price_aud_mwh,
       min(published_at) AS first_published_at
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY region_id ORDER BY settlement_ts) AS burst
    FROM stamps
)
GROUP BY region_id, burst
