WITH marked AS (
    SELECT *, (lag(price) OVER series > 300
               AND settlement_ts <= lag(settlement_ts) OVER series + INTERVAL 5 MINUTE)
              IS NOT TRUE AS starts
    FROM (${current_intervals})
    WINDOW series AS (PARTITION BY region_id ORDER BY settlement_ts)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY region_id ORDER BY settlement_ts) AS episode
    FROM marked WHERE price > 300
)
SELECT region_id, min(settlement_ts) AS started_at, max(settlement_ts) AS ended_at,
       count(*) AS intervals, max(price) AS max_price_aud_mwh,
       sum((price - 300) * demand * 5 / 60) AS excess_cost_aud
FROM numbered
GROUP BY region_id, episode
