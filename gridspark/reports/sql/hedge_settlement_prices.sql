SELECT region_id, date_trunc('quarter', settlement_date)::DATE AS quarter_start,
       count(*) AS intervals, avg(price) AS base_price,
       avg(price) FILTER (time_of_use_band = 'peak' AND isodow(settlement_date) <= 5) AS peak_price,
       avg(greatest(price - 300, 0)) AS cap_price,
       sum(greatest(price - 300, 0) * 5 / 60) AS cap_payout_aud_per_mw
FROM (${current_intervals})
GROUP BY ALL
