WITH silver AS (${silver_price_demand})
FROM (${run_report_of_silver})
