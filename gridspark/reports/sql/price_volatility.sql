WITH series AS (${current_intervals}),
moved AS (
    SELECT here.*, here.price - earlier.price AS move
    FROM series AS here
    LEFT JOIN series AS earlier
      ON earlier.region_id = here.region_id
     AND earlier.settlement_ts = here.settlement_ts - INTERVAL 5 MINUTE
)
SELECT region_id, settlement_month, count(*) AS intervals, count(move) AS moves,
       stddev_samp(price) AS price_stddev, avg(abs(move)) AS mean_abs_move,
       max(move) AS max_move, min(move) AS min_move
FROM moved
GROUP BY ALL
