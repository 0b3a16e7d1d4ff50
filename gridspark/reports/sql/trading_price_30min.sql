SELECT region_id, time_bucket(INTERVAL 30 MINUTE, settlement_ts) AS period_start,
       avg(price) AS avg_price_aud_mwh, count(*) AS intervals
FROM (${usable_rows})
GROUP BY ALL
