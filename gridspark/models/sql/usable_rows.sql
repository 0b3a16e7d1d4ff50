SELECT *, rrp_aud_mwh AS price, total_demand_mw AS demand
FROM (${silver_price_demand})
WHERE region_id IS NOT NULL AND settlement_ts IS NOT NULL
