SELECT region_id, settlement_ts, message_id, rrp_aud_mwh, total_demand_mw, is_price_spike,
       lag(settlement_ts) OVER series AS previous_ts, lag(rrp_aud_mwh) OVER series AS previous_price
FROM (${latest_messages})
WINDOW series AS (PARTITION BY region_id ORDER BY settlement_ts)
QUALIFY lead(settlement_ts) OVER series IS NULL
