SELECT region_id, settlement_date
FROM (SELECT DISTINCT region_id, settlement_date FROM (${usable_rows}))
QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY settlement_date DESC)
    <= ceil(count(*) OVER (PARTITION BY region_id) / 4)
