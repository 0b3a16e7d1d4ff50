SELECT CASE grouping(market, interconnect_zone, region_id)
           WHEN 0 THEN 'region' WHEN 1 THEN 'zone' WHEN 3 THEN 'market' ELSE 'total'
       END AS rollup_level,
       settlement_month, market, interconnect_zone, region_id, count(*) AS intervals,
       sum(demand * 5 / 60) AS energy_mwh, sum(price * demand * 5 / 60) AS cost_aud,
       sum(if(price > 300, price * demand * 5 / 60, 0)) AS spike_cost_aud
FROM (${current_intervals}) LEFT JOIN region_catalog USING (region_id)
GROUP BY settlement_month, ROLLUP (market, interconnect_zone, region_id)
