SELECT 'bronze' AS dataset, source_month AS month, region_id, count(*) AS row_count,
       sum(rrp) FILTER (isfinite(rrp)) AS price_sum, NULL::DOUBLE AS cost_sum
FROM (
    FROM price_and_demand
    QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY source_month, region_id)
)
GROUP BY source_month, region_id
UNION ALL
SELECT 'fact', strftime(settlement_month, '%Y%m'), region_id, count(*),
       sum(avg_price_aud_mwh), sum(est_market_cost_aud)
FROM (${gold_incremental_refresh})
GROUP BY settlement_month, region_id
UNION ALL
SELECT 'dimension', NULL, region_id, count(*), NULL, NULL FROM region_catalog GROUP BY region_id
