WITH messages AS (
    SELECT DISTINCT message_id, region AS region_id, settlement_ts,
           time_bucket(INTERVAL 30 MINUTE, settlement_ts + INTERVAL 1799 SECOND) AS period_end,
           rrp AS dispatch_price
    FROM (SELECT *, ${stamp} AS settlement_ts FROM dispatch_prices)
    WHERE region IS NOT NULL AND settlement_ts IS NOT NULL AND isfinite(rrp)
)
SELECT messages.*, trading.rrp_aud_mwh AS trading_price
FROM messages
LEFT JOIN (${silver_trading_price}) AS trading
  ON trading.region_id = messages.region_id AND trading.settlement_ts = messages.period_end
