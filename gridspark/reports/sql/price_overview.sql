SELECT region_id, settlement_month, count(*) AS intervals, avg(price) AS avg_price_aud_mwh,
       min(price) AS min_price_aud_mwh, max(price) AS max_price_aud_mwh,
       sum(price * demand) / nullif(sum(demand), 0) AS weighted_price_aud_mwh
FROM (${usable_rows})
GROUP BY ALL
