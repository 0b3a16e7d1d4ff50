WITH lines AS (
    SELECT *, minute(settlement_ts) % 5 = 0 AND second(settlement_ts) = 0 AS on_grid
    FROM (${usable_rows})
),
calendar AS (
    SELECT region_id,
           unnest(generate_series(min(settlement_date), max(settlement_date), INTERVAL 1 DAY))::DATE
               AS settlement_date
    FROM lines GROUP BY region_id
)
SELECT region_id, settlement_date,
       count(DISTINCT settlement_ts) FILTER (on_grid) AS present_intervals,
       288 - present_intervals AS missing_intervals,
       count(*) FILTER (on_grid) - present_intervals AS repeated_rows,
       count(*) FILTER (NOT on_grid) AS off_grid_rows,
       present_intervals = 288 AS is_complete
FROM calendar LEFT JOIN lines USING (region_id, settlement_date)
GROUP BY region_id, settlement_date
