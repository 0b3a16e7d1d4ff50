SELECT interconnect_zone, region_a, region_b, count(*) AS shared_intervals,
       count(*) FILTER (price_a <> price_b) AS separated_intervals,
       count(*) FILTER (price_a > 300 AND price_b > 300) AS joint_spikes,
       avg(price_a - price_b) AS mean_spread, avg(abs(price_a - price_b)) AS mean_abs_spread,
       CASE WHEN min(price_a) < max(price_a) AND min(price_b) < max(price_b)
            THEN corr(price_a, price_b) END AS correlation
FROM (${shared_stamps})
GROUP BY interconnect_zone, region_a, region_b
