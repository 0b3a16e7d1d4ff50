SELECT region_id, time_of_use_band, settlement_date, avg_price_aud_mwh,
       list_reduce(so_far, lambda smoothed, mean: 0.2 * mean + 0.8 * smoothed)
           AS smoothed_price_aud_mwh
FROM (
    SELECT region_id, time_of_use_band, settlement_date, avg(price) AS avg_price_aud_mwh,
           list(avg(price)) OVER (PARTITION BY region_id, time_of_use_band ORDER BY settlement_date)
               AS so_far
    FROM (${current_intervals})
    GROUP BY region_id, time_of_use_band, settlement_date
)
