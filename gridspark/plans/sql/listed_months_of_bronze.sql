-- Monthly totals of the listed regions' stamped rows, over a relation named bronze.
SELECT region_id, settlement_month, count(*) AS intervals, sum(rrp_aud_mwh) AS price_sum,
       count(DISTINCT (settlement_date, time_of_use_band)) AS bands,
       count(*) FILTER (is_price_spike) AS spikes
FROM (${silver_of_bronze}) SEMI JOIN region_catalog USING (region_id)
WHERE settlement_ts IS NOT NULL
GROUP BY region_id, settlement_month
