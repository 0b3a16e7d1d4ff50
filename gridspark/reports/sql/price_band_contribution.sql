SELECT region_id, settlement_month,
       CASE WHEN price < 0 THEN 'negative' WHEN price <= 300 THEN 'normal' ELSE 'spike' END
           AS price_band,
       count(*) AS intervals, sum(price * demand * 5 / 60) AS cost_aud,
       sum(price) / sum(count(*)) OVER (PARTITION BY region_id, settlement_month)
           AS price_contribution
FROM (${current_intervals})
GROUP BY region_id, settlement_month, price_band
