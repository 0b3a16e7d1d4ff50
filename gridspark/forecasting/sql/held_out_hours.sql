-- The hours that the day-ahead forecasts cover, with everything but the forecasts themselves.
WITH hourly AS (
    SELECT region_id, settlement_date, date_trunc('hour', settlement_ts) AS hour_start,
           avg(demand) AS mw, avg(least(price, 300)) AS capped
    FROM (${current_intervals})
    GROUP BY ALL
)
SELECT today.region_id, today.hour_start, today.mw AS actual_mw, yesterday.mw AS naive_mw,
       today.capped AS actual_price, yesterday.capped AS naive_price
FROM (FROM hourly SEMI JOIN (${held_out_dates}) USING (region_id, settlement_date)) AS today
JOIN hourly AS yesterday
  ON yesterday.region_id = today.region_id
 AND yesterday.hour_start = today.hour_start - INTERVAL 24 HOUR
