WITH silver AS (SELECT * FROM (${silver_price_demand}) WHERE settlement_ts IS NOT NULL)
SELECT region_id, settlement_date, settlement_month, time_of_use_band,
       round_even(mean_price * 100, 0) / 100 + 0.0 AS avg_price_aud_mwh,
       round_even(low_price * 100, 0) / 100 + 0.0 AS min_price_aud_mwh,
       round_even(high_price * 100, 0) / 100 + 0.0 AS max_price_aud_mwh,
       round_even(middle_price * 100, 0) / 100 + 0.0 AS median_price_aud_mwh,
       round_even(mean_demand * 100, 0) / 100 + 0.0 AS avg_demand_mw,
       round_even(high_demand * 100, 0) / 100 + 0.0 AS peak_demand_mw,
       spikes AS spike_intervals,
       n AS total_intervals,
       round_even(mean_price * mean_demand * 5 / 60 * 100, 0) / 100 + 0.0 AS est_market_cost_aud,
       round_even(spikes / n * 100 * 100, 0) / 100 AS spike_pct,
       round_even(change * 100, 0) / 100 + 0.0 AS price_change_dod
FROM (
    SELECT *, mean_price - lag(mean_price) OVER series AS change
    FROM (${totals_of_silver})
    WINDOW series AS (PARTITION BY region_id, time_of_use_band ORDER BY settlement_date)
)
