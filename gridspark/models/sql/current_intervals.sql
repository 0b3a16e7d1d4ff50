SELECT * FROM (${usable_rows})
QUALIFY row_number() OVER (
    PARTITION BY region_id, settlement_ts ORDER BY ingested_at DESC, price DESC, demand DESC) = 1
