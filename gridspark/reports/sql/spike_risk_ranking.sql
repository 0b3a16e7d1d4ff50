SELECT *, rank() OVER (ORDER BY spike_intervals DESC) AS spike_rank
FROM (
    SELECT region_id, count(*) FILTER (price > 300) AS spike_intervals, count(*) AS total_intervals,
           100 * spike_intervals / total_intervals AS spike_pct, max(price) AS max_price_aud_mwh
    FROM (${usable_rows})
    GROUP BY region_id
)
