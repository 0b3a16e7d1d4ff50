WITH silver AS (${silver_price_demand})
${fact_of_silver}
