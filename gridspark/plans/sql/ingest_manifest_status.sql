WITH lookback AS (SELECT 60 AS days),
expected AS (
    SELECT region_id, unnest((SELECT list(source_month) FROM (${lookback_months}))) AS source_month
    FROM (SELECT DISTINCT region_id FROM feed_responses)
)
SELECT region_id, source_month,
       'PRICE_AND_DEMAND_' || source_month || '_' || region_id || '.csv' AS file_name,
       fetch_id, coalesce(files.status, 'missing') AS status,
       if(files.status = 'loaded', len(records), 0) AS data_rows
FROM expected LEFT JOIN (${lookback_files}) AS files USING (region_id, source_month)
