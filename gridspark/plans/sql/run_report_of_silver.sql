-- The thirteen nodes of a build over a relation named silver.
WITH checks AS (${checks_of_silver}),
nodes AS (
    SELECT model, concat_ws('_', check_kind, model, column_name) AS node,
           if(failures = 0, 'pass', 'fail') AS outcome, failures AS found, NULL AS size
    FROM checks
    UNION ALL
    SELECT model, model, 'success', NULL, size
    FROM (
        SELECT 'stg_price_and_demand' AS model, count(*) AS size FROM silver
        UNION ALL SELECT 'fct_energy_cost', count(*) FROM (${fact_of_silver})
        UNION ALL SELECT 'dim_region', count(*) FROM (${home_regions})
    )
)
SELECT node, if(held, 'skipped', outcome) AS status, if(held, NULL, found) AS failures,
       if(held, NULL, size) AS row_count
FROM (
    SELECT *, model = 'fct_energy_cost'
              AND EXISTS (FROM checks WHERE model = 'stg_price_and_demand' AND failures > 0) AS held
    FROM nodes
)
