WITH bronze AS (FROM price_and_demand)
${silver_of_bronze}
