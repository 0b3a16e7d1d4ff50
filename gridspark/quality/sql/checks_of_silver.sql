-- The failures of the ten checks over a relation named silver.
WITH fact AS (${fact_of_silver}), dimension AS (${home_regions})
SELECT 'stg_price_and_demand' AS model, 'not_null' AS check_kind, 'region_id' AS column_name,
       count(*) - count(region_id) AS failures FROM silver
UNION ALL SELECT 'stg_price_and_demand', 'not_null', 'settlement_ts',
       count(*) - count(settlement_ts) FROM silver
UNION ALL SELECT 'stg_price_and_demand', 'not_null', 'rrp_aud_mwh',
       count(*) - count(rrp_aud_mwh) FROM silver
UNION ALL SELECT 'stg_price_and_demand', 'accepted_values', 'region_id',
       count(DISTINCT region_id) FROM silver ANTI JOIN dimension USING (region_id)
UNION ALL SELECT 'stg_price_and_demand', 'accepted_values', 'time_of_use_band',
       count(DISTINCT time_of_use_band) FROM silver
       WHERE time_of_use_band NOT IN ('peak', 'off_peak')
UNION ALL SELECT 'fct_energy_cost', 'not_null', 'region_id', count(*) - count(region_id) FROM fact
UNION ALL SELECT 'fct_energy_cost', 'not_null', 'settlement_date',
       count(*) - count(settlement_date) FROM fact
UNION ALL SELECT 'fct_energy_cost', 'not_null', 'avg_price_aud_mwh',
       count(*) - count(avg_price_aud_mwh) FROM fact
UNION ALL SELECT 'dim_region', 'not_null', 'region_id', count(*) - count(region_id) FROM dimension
UNION ALL SELECT 'dim_region', 'unique', 'region_id', count(region_id)
       FROM (SELECT region_id FROM dimension GROUP BY ALL HAVING count(*) > 1)
