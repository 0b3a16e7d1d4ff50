WITH lookback AS (SELECT 7 AS days), files AS (${lookback_files}), bronze AS (${bronze_of_files}),
silver AS (${silver_of_bronze})
FROM (${run_report_of_silver})
