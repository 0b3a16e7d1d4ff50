SELECT region_id, settlement_month,
       row_number() OVER (
           PARTITION BY region_id, settlement_month ORDER BY price DESC, settlement_ts
       )::INT AS price_rank,
       settlement_ts, rrp_aud_mwh, total_demand_mw
FROM (${current_intervals})
QUALIFY price_rank <= 10
