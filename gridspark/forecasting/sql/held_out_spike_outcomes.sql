-- The intervals that get a spike probability, and whether a spike did follow.
SELECT region_id, settlement_ts, spike_follows
FROM (
    SELECT *, bool_or(price > 300) OVER (
               PARTITION BY region_id ORDER BY settlement_ts
               RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 30 MINUTE FOLLOWING
           ) AS spike_follows
    FROM (${current_intervals})
)
SEMI JOIN (${held_out_dates}) USING (region_id, settlement_date)
WHERE spike_follows IS NOT NULL
