SELECT * FROM feed_responses
QUALIFY row_number() OVER (
    PARTITION BY region_id, source_month ORDER BY fetched_at DESC, fetch_id DESC) = 1
