SELECT CASE WHEN isfinite(rrp) IS NOT TRUE THEN 'missing_price'
            WHEN isfinite(totaldemand) IS NOT TRUE THEN 'missing_demand'
            WHEN settlementdate IS NOT NULL AND ${stamp} IS NULL THEN 'bad_stamp' END AS reason,
       region, settlementdate, _source_url, _ingested_at
FROM price_and_demand
WHERE reason IS NOT NULL
