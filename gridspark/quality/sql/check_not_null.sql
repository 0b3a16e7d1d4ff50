WITH silver AS (
    SELECT region_id, settlement_ts, rrp_aud_mwh, ingested_at FROM (${silver_price_demand})
)
SELECT 'region_id' AS column_name, * FROM silver WHERE region_id IS NULL
UNION ALL
SELECT 'settlement_ts', * FROM silver WHERE settlement_ts IS NULL
