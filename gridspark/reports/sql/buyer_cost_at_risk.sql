WITH days AS (
    SELECT region_id, settlement_date, avg(price) AS price FROM (${current_intervals}) GROUP BY ALL
),
held AS (
    SELECT *, count(*) OVER (PARTITION BY buyer_id) AS plans
    FROM load_plans SEMI JOIN days USING (region_id)
    WHERE buyer_id IS NOT NULL AND isfinite(load_mw)
),
costs AS (
    SELECT buyer_id, plans, settlement_date, sum(load_mw * 24 * price) AS cost
    FROM held JOIN days USING (region_id)
    GROUP BY ALL
)
SELECT buyer_id, plans, count(*) AS priced_days, avg(cost) AS mean_day_cost_aud,
       list(cost ORDER BY cost)[(95 * count(*) + 99) // 100] AS p95_day_cost_aud,
       max(cost) AS worst_day_cost_aud
FROM costs
GROUP BY buyer_id, plans
