-- Silver over a relation named bronze.
SELECT region AS region_id, settlement_ts, ${calendar},
       rrp AS rrp_aud_mwh, totaldemand AS total_demand_mw, periodtype AS period_type,
       rrp > 300 AS is_price_spike, _ingested_at AS ingested_at
FROM (SELECT *, ${stamp} AS settlement_ts FROM bronze)
WHERE isfinite(rrp) AND isfinite(totaldemand)
  AND (settlementdate IS NULL OR settlement_ts IS NOT NULL)
