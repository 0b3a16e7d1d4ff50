WITH versions AS (
    SELECT region_id, settlement_date,
           first({'p': price, 'd': demand} ORDER BY ingested_at, price DESC, demand DESC) AS was,
           last({'p': price, 'd': demand} ORDER BY ingested_at, price, demand) AS latest
    FROM (${usable_rows})
    GROUP BY region_id, settlement_date, settlement_ts
)
SELECT region_id, settlement_date, count(*) AS intervals,
       count(*) FILTER (was.p <> latest.p OR was.d <> latest.d) AS revised_intervals,
       sum(was.p * was.d * 5 / 60) AS first_cost_aud,
       sum(latest.p * latest.d * 5 / 60) AS current_cost_aud,
       count(*) FILTER (was.p > 300) AS first_spikes,
       count(*) FILTER (latest.p > 300) AS current_spikes
FROM versions
GROUP BY region_id, settlement_date
HAVING revised_intervals > 0
