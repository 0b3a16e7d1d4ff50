SELECT 'region_id' AS column_name, region_id AS value_field, count(*) AS n_records
FROM (${silver_price_demand})
WHERE region_id NOT IN (SELECT region_id FROM (${home_regions}))
GROUP BY region_id
