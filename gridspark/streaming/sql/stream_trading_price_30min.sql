SELECT region_id, time_bucket(INTERVAL 30 MINUTE, settlement_ts) AS period_start,
       count(*) AS intervals, arg_min(rrp_aud_mwh, settlement_ts) AS open_price,
       max(rrp_aud_mwh) AS high_price, min(rrp_aud_mwh) AS low_price,
       arg_max(rrp_aud_mwh, settlement_ts) AS close_price, avg(rrp_aud_mwh) AS avg_price_aud_mwh
FROM (${latest_messages})
GROUP BY ALL
