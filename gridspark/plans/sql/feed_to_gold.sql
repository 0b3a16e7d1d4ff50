WITH lookback AS (SELECT 30 AS days), files AS (${lookback_files}), bronze AS (${bronze_of_files}),
silver AS (
    SELECT * FROM (${silver_of_bronze}) SEMI JOIN region_catalog USING (region_id)
    WHERE settlement_ts IS NOT NULL
)
${fact_of_silver}
