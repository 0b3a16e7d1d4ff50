-- One row per delivery of a relation named bronze.
SELECT source_month, region_id, _ingested_at, count(*) AS row_count,
       sum(rrp) FILTER (isfinite(rrp)) AS rrp_sum,
       sum(totaldemand) FILTER (isfinite(totaldemand)) AS demand_sum
FROM bronze
GROUP BY ALL
