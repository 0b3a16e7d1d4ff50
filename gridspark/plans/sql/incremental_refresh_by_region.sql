WITH lookback AS (SELECT 2 AS days), files AS (${lookback_files}), fresh AS (${bronze_of_files}),
bronze AS (
    SELECT * FROM price_and_demand ANTI JOIN fresh USING (source_month, region_id)
    UNION ALL BY NAME
    FROM fresh
)
${totals_of_bronze}
