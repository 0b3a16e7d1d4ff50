WITH judged AS (
    SELECT *, CASE WHEN (isfinite(rrp) AND isfinite(totaldemand)) IS NOT TRUE THEN 'bad_measure'
                   WHEN ${stamp} IS NULL THEN 'bad_stamp'
                   WHEN (region IN (SELECT region_id FROM region_catalog)) IS NOT TRUE
                   THEN 'bad_region' END AS reason
    FROM price_and_demand
),
bronze AS (FROM judged WHERE reason IS NULL),
silver AS (${silver_of_bronze})
SELECT area, label, count(*) AS row_count
FROM (
    SELECT 'quarantine' AS area, reason AS label FROM judged WHERE reason IS NOT NULL
    UNION ALL SELECT 'silver', region_id FROM silver
    UNION ALL SELECT 'fact', region_id FROM (${fact_of_silver})
    UNION ALL SELECT 'dimension', region_id FROM region_catalog
)
GROUP BY ALL
