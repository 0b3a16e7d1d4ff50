SELECT region_id, if(isodow(settlement_date) >= 6, 'weekend', 'weekday') AS day_type, hour_of_day,
       count(*) AS intervals, avg(price) AS avg_price_aud_mwh,
       median(price) AS median_price_aud_mwh, avg(demand) AS avg_demand_mw,
       100 * avg((price > 300)::INT) AS spike_pct, 100 * avg((price < 0)::INT) AS negative_pct
FROM (${current_intervals})
GROUP BY ALL
