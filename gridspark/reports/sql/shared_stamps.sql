WITH zoned AS (${zoned_intervals})
SELECT interconnect_zone, a.settlement_month, a.region_id AS region_a, b.region_id AS region_b,
       a.price AS price_a, b.price AS price_b
FROM zoned AS a JOIN zoned AS b USING (interconnect_zone, settlement_ts)
WHERE a.region_id < b.region_id
