WITH bronze AS (FROM price_and_demand)
SELECT source_month, region_id, _ingested_at, row_count AS rows_kept,
       (sum(row_count) OVER file - row_count)::BIGINT AS rows_removed,
       count(*) OVER file - 1 AS deliveries_removed, rrp_sum
FROM (${totals_of_bronze})
WINDOW file AS (PARTITION BY source_month, region_id)
QUALIFY _ingested_at = max(_ingested_at) OVER file
