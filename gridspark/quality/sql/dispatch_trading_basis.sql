WITH half_hours AS (
    SELECT t.region_id, t.settlement_date, t.rrp_aud_mwh - avg(d.price) AS basis
    FROM (${silver_trading_price}) AS t
    LEFT JOIN (${current_intervals}) AS d
      ON d.region_id = t.region_id
     AND d.settlement_ts > t.settlement_ts - INTERVAL 30 MINUTE
     AND d.settlement_ts <= t.settlement_ts
    WHERE minute(t.settlement_ts) IN (0, 30) AND second(t.settlement_ts) = 0
    GROUP BY t.region_id, t.settlement_date, t.settlement_ts, t.rrp_aud_mwh
)
SELECT region_id, settlement_date, count(*) AS half_hours, count(basis) AS matched_half_hours,
       avg(basis) AS mean_basis, avg(abs(basis)) AS mean_abs_basis, max(abs(basis)) AS max_abs_basis
FROM half_hours
GROUP BY ALL
