SELECT * EXCLUDE (settlement_month, hour_of_day) FROM (${usable_messages})
