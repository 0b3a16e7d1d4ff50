SELECT DISTINCT message_id, region AS region_id, settlement_ts, ${calendar},
       rrp AS rrp_aud_mwh, totaldemand AS total_demand_mw, periodtype AS period_type,
       rrp > 300 AS is_price_spike, published_at
FROM (SELECT *, ${stamp} AS settlement_ts FROM dispatch_prices)
WHERE region IS NOT NULL AND settlement_ts IS NOT NULL AND isfinite(rrp) AND isfinite(totaldemand)
