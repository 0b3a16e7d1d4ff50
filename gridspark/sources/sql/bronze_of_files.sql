-- The bronze rows of a relation named files.
SELECT nullif(record[list_position(names, 'REGION')], '') AS region,
       nullif(record[list_position(names, 'SETTLEMENTDATE')], '') AS settlementdate,
       if(isfinite(demand), demand, NULL) AS totaldemand,
       if(isfinite(price), price, NULL) AS rrp,
       nullif(record[list_position(names, 'PERIODTYPE')], '') AS periodtype,
       region_id,
       source_url AS _source_url,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS _ingested_at,
       source_month
FROM (
    SELECT *, try_cast(record[list_position(names, 'TOTALDEMAND')] AS DOUBLE) AS demand,
           try_cast(record[list_position(names, 'RRP')] AS DOUBLE) AS price
    FROM (
        SELECT region_id, source_month, source_url, fetched_at, names, unnest(records) AS record
        FROM files WHERE status = 'loaded'
    )
)
