-- The months that a run loads, given a one-row relation named lookback.
SELECT DISTINCT strftime(as_of - days_back::INT, '%Y%m') AS source_month
FROM (
    SELECT (SELECT max(fetched_at)::DATE FROM feed_responses) AS as_of,
           unnest(range(days + 1)) AS days_back
    FROM lookback
)
