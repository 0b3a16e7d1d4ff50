CAST(settlement_ts AS DATE) AS settlement_date,
CAST(date_trunc('month', settlement_ts) AS DATE) AS settlement_month,
hour(settlement_ts) AS hour_of_day,
if(hour(settlement_ts) BETWEEN 7 AND 21, 'peak', 'off_peak') AS time_of_use_band
