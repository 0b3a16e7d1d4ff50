WITH series AS (${current_intervals}),
grid AS (
    SELECT region_id,
           unnest(generate_series(
               time_bucket(INTERVAL 5 MINUTE, min(settlement_ts)),
               max(settlement_ts),
               INTERVAL 5 MINUTE)) AS grid_time
    FROM series GROUP BY region_id
)
SELECT grid.region_id, grid_time AS settlement_ts, series.settlement_ts AS source_ts,
       rrp_aud_mwh, total_demand_mw, grid_time <> series.settlement_ts AS is_filled
FROM grid
ASOF JOIN series ON grid.region_id = series.region_id AND grid_time >= series.settlement_ts
WHERE grid_time <= series.settlement_ts + INTERVAL 30 MINUTE
