SELECT * EXCLUDE (settlement_month, hour_of_day)
FROM (
    SELECT region AS region_id, settlement_ts, ${calendar},
           rrp AS rrp_aud_mwh, rrp > 300 AS is_price_spike, _ingested_at AS ingested_at
    FROM (SELECT *, ${stamp} AS settlement_ts FROM trading_prices)
    WHERE region IS NOT NULL AND settlement_ts IS NOT NULL AND isfinite(rrp)
    QUALIFY row_number() OVER (
        PARTITION BY region, settlement_ts ORDER BY _ingested_at DESC, rrp DESC) = 1
)
