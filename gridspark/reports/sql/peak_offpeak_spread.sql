SELECT *, spread - lag(spread) OVER (PARTITION BY region_id ORDER BY settlement_date)
           AS spread_change
FROM (
    SELECT region_id, settlement_date,
           avg(price) FILTER (time_of_use_band = 'peak') AS peak_price,
           avg(price) FILTER (time_of_use_band = 'off_peak') AS off_peak_price,
           peak_price - off_peak_price AS spread
    FROM (${usable_rows})
    GROUP BY region_id, settlement_date
)
