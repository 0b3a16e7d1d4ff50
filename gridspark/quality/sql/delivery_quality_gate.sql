WITH lines AS (
    SELECT *, isfinite(rrp) AND isfinite(totaldemand) AS is_checked, ${stamp} AS settlement_ts,
           region NOT IN (SELECT listed.region_id FROM region_catalog AS listed) AS is_unknown
    FROM price_and_demand
),
deliveries AS (
    SELECT source_month, region_id, _ingested_at,
           count(*) FILTER (is_checked) AS checked_rows,
           count(*) FILTER (is_checked AND region IS NULL) AS null_regions,
           count(*) FILTER (is_checked AND settlement_ts IS NULL) AS bad_stamps,
           count(DISTINCT region) FILTER (is_checked AND is_unknown) AS unknown_regions,
           checked_rows > 0 AND null_regions + bad_stamps + unknown_regions = 0 AS passed
    FROM lines
    GROUP BY source_month, region_id, _ingested_at
)
SELECT *, passed AND row_number() OVER (
           PARTITION BY source_month, region_id, passed ORDER BY _ingested_at DESC) = 1 AS released
FROM deliveries
