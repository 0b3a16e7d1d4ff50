WITH curves AS (
    SELECT region_id, [(pct * count(*) + 99) // 100 FOR pct IN range(1, 101)] AS positions,
           list(price ORDER BY price DESC) AS prices, list(demand ORDER BY demand DESC) AS demands
    FROM (${current_intervals})
    GROUP BY ROLLUP (region_id)
    HAVING count(*) > 0
)
SELECT region_id, unnest(range(1, 101))::INT AS exceeded_pct,
       unnest(list_select(prices, positions)) AS price_aud_mwh,
       unnest(list_select(demands, positions)) AS demand_mw
FROM curves
