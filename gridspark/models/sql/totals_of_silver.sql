-- Unrounded daily figures over a relation named silver.
SELECT region_id, settlement_date, settlement_month, time_of_use_band,
       count(*) AS n,
       count(*) FILTER (rrp_aud_mwh > 300) AS spikes,
       sum(p)::VARCHAR::DOUBLE / n AS mean_price,
       min(rrp_aud_mwh) AS low_price,
       max(rrp_aud_mwh) AS high_price,
       list(rrp_aud_mwh ORDER BY rrp_aud_mwh) AS prices,
       (prices[(n + 1) // 2] + prices[n // 2 + 1]) / 2 AS middle_price,
       sum(d)::VARCHAR::DOUBLE / n AS mean_demand,
       max(total_demand_mw) AS high_demand,
       sum(p * d)::VARCHAR::DOUBLE AS hourly_cost
FROM (SELECT *, rrp_aud_mwh::DECIMAL(19, 5) AS p, total_demand_mw::DECIMAL(19, 5) AS d FROM silver)
GROUP BY region_id, settlement_date, settlement_month, time_of_use_band
