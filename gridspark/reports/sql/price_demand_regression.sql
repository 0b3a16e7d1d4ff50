SELECT region_id, time_of_use_band, count(*) AS intervals,
       CASE WHEN min(demand) < max(demand) THEN regr_slope(price, demand) END AS slope,
       CASE WHEN min(demand) < max(demand) THEN regr_intercept(price, demand) END AS intercept,
       CASE WHEN min(demand) < max(demand) AND min(price) < max(price)
            THEN regr_r2(price, demand) END AS r_squared
FROM (${current_intervals})
WHERE price <= 300
GROUP BY region_id, time_of_use_band
