WITH dated AS (
    SELECT *, time_of_use_band = 'peak' AS is_peak,
           settlement_date > max(settlement_date) OVER (PARTITION BY region_id) - 30 AS is_recent
    FROM (${usable_rows})
)
SELECT region_id, region_name, max(settlement_date) AS latest_date,
       avg(price) AS avg_price_aud_mwh,
       avg(price) FILTER (is_peak) - avg(price) FILTER (NOT is_peak) AS peak_spread,
       100 * avg(is_price_spike::INT) AS spike_pct,
       15 * avg(price) FILTER (is_recent AND is_peak)
           + 9 * avg(price) FILTER (is_recent AND NOT is_peak) AS cost_per_mw_day_aud
FROM dated LEFT JOIN region_catalog USING (region_id)
GROUP BY region_id, region_name
