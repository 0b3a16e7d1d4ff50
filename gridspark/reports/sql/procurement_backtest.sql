WITH series AS (${current_intervals}),
spans AS (
    SELECT *, quoted_on - settlement_date BETWEEN 1 AND trailing_days AS before,
           settlement_date - quoted_on + 1 BETWEEN 1 AND horizon_days AS during
    FROM load_plans LEFT JOIN (${band_days}) USING (region_id)
)
SELECT plan_id,
       (15 * sum(total) FILTER (before AND is_peak) / sum(n) FILTER (before AND is_peak)
        + 9 * sum(total) FILTER (before AND NOT is_peak) / sum(n) FILTER (before AND NOT is_peak))
           / 24 AS expected_price,
       coalesce(sum(n) FILTER (during), 0)::BIGINT AS priced_intervals,
       sum(total) FILTER (during) / sum(n) FILTER (during) AS realised_price,
       CASE WHEN isfinite(load_mw)
            THEN realised_price * load_mw * priced_intervals * 5 / 60 END AS spot_cost_aud,
       CASE WHEN isfinite(load_mw) AND isfinite(offer_aud_mwh)
            THEN offer_aud_mwh * load_mw * priced_intervals * 5 / 60 END AS offer_cost_aud
FROM spans
GROUP BY plan_id, load_mw, offer_aud_mwh
