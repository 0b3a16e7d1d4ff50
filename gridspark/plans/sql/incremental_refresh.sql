WITH bronze AS (${refreshed_bronze})
${totals_of_bronze}
