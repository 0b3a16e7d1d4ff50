WITH silver AS (${silver_price_demand})
SELECT *, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM (${checks_of_silver})
