WITH old AS (WITH bronze AS (FROM price_and_demand) ${listed_months_of_bronze}),
new AS (WITH bronze AS (${refreshed_bronze}) ${listed_months_of_bronze}),
viewed AS (
    SELECT 'initial' AS stage, * FROM old
    UNION ALL SELECT unnest(['ingested', 'rebuilt']), * FROM new
),
built AS (
    SELECT unnest(['initial', 'ingested']) AS stage, * FROM old
    UNION ALL SELECT 'rebuilt', * FROM new
)
SELECT stage, region_id, settlement_month,
       coalesce(viewed.intervals, 0) AS silver_rows,
       coalesce(viewed.price_sum, 0) AS silver_price_sum,
       coalesce(built.bands, 0) AS fact_rows,
       coalesce(built.intervals, 0) AS fact_intervals,
       coalesce(built.spikes, 0) AS fact_spikes
FROM viewed FULL JOIN built USING (stage, region_id, settlement_month)
