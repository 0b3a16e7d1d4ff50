WITH days AS (
    SELECT region_id, settlement_date, avg(price) AS day_price FROM (${current_intervals}) GROUP BY ALL
),
plan_days AS (
    SELECT *, quoted_on + unnest(range(least(horizon_days, closing - quoted_on + 1)))::INT
        AS settlement_date
    FROM load_plans, (SELECT max(settlement_date) AS closing FROM days)
    WHERE buyer_id IS NOT NULL AND region_id IS NOT NULL AND isfinite(load_mw)
      AND horizon_days > 0 AND quoted_on <= closing
),
priced AS (
    SELECT *, sum(load_mw) OVER (PARTITION BY buyer_id, region_id, settlement_date) AS day_load,
           CASE WHEN day_price IS NOT NULL THEN load_mw * 24 END AS energy
    FROM plan_days LEFT JOIN days USING (region_id, settlement_date)
)
SELECT buyer_id, region_id, date_trunc('month', settlement_date)::DATE AS settlement_month,
       count(DISTINCT plan_id) AS plans,
       max(day_load) AS peak_load_mw,
       count(*) - count(day_price) AS unpriced_plan_days,
       coalesce(sum(energy), 0) AS energy_mwh,
       coalesce(sum(energy * day_price), 0) AS spot_cost_aud,
       coalesce(sum(energy * if(isfinite(offer_aud_mwh), offer_aud_mwh, day_price)), 0) AS payable_aud
FROM priced
GROUP BY ALL
