SELECT *, ceil(date_diff('second', gap_after, resumes_at) / 300)::BIGINT - 1 AS missing_intervals
FROM (
    SELECT region_id, settlement_ts AS gap_after,
           lead(settlement_ts) OVER (PARTITION BY region_id ORDER BY settlement_ts) AS resumes_at
    FROM (${current_intervals})
)
WHERE resumes_at > gap_after + INTERVAL 5 MINUTE
