WITH bronze AS (
    SELECT * FROM price_and_demand
    QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY source_month, region_id)
),
silver AS (${silver_of_bronze})
${fact_of_silver}
