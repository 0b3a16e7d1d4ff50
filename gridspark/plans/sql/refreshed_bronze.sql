WITH lookback AS (SELECT 2 AS days), files AS (${lookback_files})
SELECT * FROM price_and_demand
WHERE source_month NOT IN (SELECT source_month FROM files WHERE status = 'loaded')
UNION ALL BY NAME
${bronze_of_files}
