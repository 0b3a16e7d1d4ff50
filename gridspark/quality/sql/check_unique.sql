SELECT region_id, settlement_ts, count(*) AS n_records, count(DISTINCT ingested_at) AS n_downloads,
       count(DISTINCT price) > 1 OR count(DISTINCT demand) > 1 AS is_conflict
FROM (${usable_rows})
GROUP BY ALL
HAVING count(*) > 1
