-- The checked fact over a relation named silver.
SELECT region_id, settlement_date, settlement_month, time_of_use_band,
       round(mean_price * 100) / 100 + 0.0 AS avg_price_aud_mwh,
       round(low_price * 100) / 100 + 0.0 AS min_price_aud_mwh,
       round(high_price * 100) / 100 + 0.0 AS max_price_aud_mwh,
       round(middle_price * 100) / 100 + 0.0 AS median_price_aud_mwh,
       round(mean_demand * 100) / 100 + 0.0 AS avg_demand_mw,
       round(high_demand * 100) / 100 + 0.0 AS peak_demand_mw,
       spikes AS spike_intervals,
       n AS total_intervals,
       round(hourly_cost * 5 / 60) + 0.0 AS est_market_cost_aud,
       round(spikes::DOUBLE * 100 / n * 100) / 100 AS spike_pct,
       round((avg_price_aud_mwh - lag(round(mean_price * 100) / 100) OVER series) * 100) / 100
           + 0.0 AS price_change_dod
FROM (${totals_of_silver})
WINDOW series AS (PARTITION BY region_id, time_of_use_band ORDER BY settlement_date NULLS LAST)
