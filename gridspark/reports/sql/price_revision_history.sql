WITH versions AS (
    SELECT region_id, settlement_ts, ingested_at AS valid_from, max(price) AS rrp_aud_mwh
    FROM (${usable_rows})
    GROUP BY region_id, settlement_ts, ingested_at
    QUALIFY max(price) IS DISTINCT FROM
        lag(max(price)) OVER (PARTITION BY region_id, settlement_ts ORDER BY ingested_at)
)
SELECT region_id, settlement_ts, (row_number() OVER history)::INT AS version_no, rrp_aud_mwh,
       valid_from, lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY region_id, settlement_ts ORDER BY valid_from)
QUALIFY count(*) OVER (PARTITION BY region_id, settlement_ts) > 1
