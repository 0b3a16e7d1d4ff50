WITH series AS (${current_intervals}),
ramped AS (
    SELECT here.*, here.demand - earlier.demand AS ramp
    FROM series AS here
    LEFT JOIN series AS earlier
      ON earlier.region_id = here.region_id
     AND earlier.settlement_ts = here.settlement_ts - INTERVAL 1 HOUR
)
SELECT region_id, settlement_month, sum(demand * 5 / 60) AS energy_mwh,
       min(demand) AS min_demand_mw, max(demand) AS peak_demand_mw,
       first(settlement_ts ORDER BY demand DESC, settlement_ts) AS peak_at,
       first(price ORDER BY demand DESC, settlement_ts) AS price_at_peak,
       CASE WHEN max(demand) > 0 THEN avg(demand) / max(demand) END AS load_factor,
       max(ramp) AS max_ramp_mw
FROM ramped
GROUP BY region_id, settlement_month
