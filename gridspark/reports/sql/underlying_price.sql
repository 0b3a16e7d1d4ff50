WITH RECURSIVE clipping AS (
    SELECT region_id, settlement_month, 0 AS rounds, count(*) AS total, list(price) AS kept
    FROM (${current_intervals})
    GROUP BY region_id, settlement_month
    UNION ALL
    SELECT region_id, settlement_month, rounds + 1, total, inside
    FROM (
        SELECT *, [p FOR p IN kept IF abs(p - centre) <= reach] AS inside
        FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_samp(kept) AS reach FROM clipping)
    )
    WHERE list_min(kept) < list_max(kept) AND len(inside) < len(kept)
)
SELECT region_id, settlement_month, rounds, len(kept) AS kept_intervals,
       total - len(kept) AS removed_intervals, list_avg(kept) AS underlying_price_aud_mwh,
       list_min(kept) AS low_price, list_max(kept) AS high_price
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY region_id, settlement_month)
