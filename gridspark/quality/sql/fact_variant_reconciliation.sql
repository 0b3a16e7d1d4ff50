WITH checked AS (${gold_energy_cost}), serving AS (${gold_energy_cost_interval_mean}),
measures AS (
    SELECT unnest([
        'avg_price_aud_mwh', 'min_price_aud_mwh', 'max_price_aud_mwh', 'median_price_aud_mwh',
        'avg_demand_mw', 'peak_demand_mw', 'spike_intervals', 'total_intervals',
        'est_market_cost_aud', 'spike_pct', 'price_change_dod']) AS column_name
),
cells AS (
    UNPIVOT (FROM checked UNION ALL FROM serving)
    ON COLUMNS(* EXCLUDE (region_id, settlement_date, settlement_month, time_of_use_band))
    INTO NAME column_name VALUE amount
),
compared AS (
    SELECT column_name, max(amount) - min(amount) AS difference
    FROM cells
    GROUP BY column_name, region_id, settlement_date, time_of_use_band
    HAVING count(amount) = 2
)
SELECT column_name, count(difference) AS compared_rows,
       count(*) FILTER (difference > 0) AS differing_rows, max(difference) AS max_abs_difference
FROM measures LEFT JOIN compared USING (column_name)
GROUP BY column_name
