WITH silver AS (${latest_messages})
${fact_of_silver}
