SELECT *
FROM (
    SELECT region_id AS requested_region, region AS found_region,
           (region = region_id) IS TRUE AS matches_request,
           (region IN (SELECT region_id FROM region_catalog)) IS TRUE AS in_catalog,
           count(*) AS n_records, count(DISTINCT _source_url) AS n_files
    FROM price_and_demand
    GROUP BY region_id, region
)
WHERE NOT (matches_request AND in_catalog)
