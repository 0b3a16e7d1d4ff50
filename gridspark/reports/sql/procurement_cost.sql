WITH series AS (${usable_rows}),
days AS (
    SELECT *, max(settlement_date) OVER (PARTITION BY region_id) AS latest FROM (${band_days})
),
spans AS (
    SELECT *, latest - settlement_date < trailing_days AS counts
    FROM load_plans LEFT JOIN days USING (region_id)
)
SELECT plan_id, max(latest) AS priced_through,
       sum(total) FILTER (counts AND is_peak) / sum(n) FILTER (counts AND is_peak) AS peak_price,
       sum(total) FILTER (counts AND NOT is_peak) / sum(n) FILTER (counts AND NOT is_peak)
           AS off_peak_price,
       CASE WHEN isfinite(load_mw) AND horizon_days >= 1
            THEN (15 * peak_price + 9 * off_peak_price) * load_mw * horizon_days END AS est_cost_aud
FROM spans
GROUP BY plan_id, load_mw, horizon_days
