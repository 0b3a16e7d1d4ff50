-- The demand shapes that are clustered.
SELECT region_id, settlement_date, [mw / list_avg(means) FOR mw IN means] AS shape
FROM (
    SELECT region_id, settlement_date, list(mw ORDER BY hour_of_day) AS means
    FROM (
        SELECT region_id, settlement_date, hour_of_day, avg(demand) AS mw
        FROM (${current_intervals})
        GROUP BY ALL
    )
    WHERE mw > 0
    GROUP BY region_id, settlement_date
    HAVING count(*) = 24
)
