WITH bronze AS (FROM price_and_demand UNION ALL BY NAME FROM price_history),
intervals AS (
    SELECT * FROM (${silver_of_bronze})
    WHERE region_id IS NOT NULL AND settlement_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region_id, settlement_ts
        ORDER BY ingested_at DESC, rrp_aud_mwh DESC, total_demand_mw DESC) = 1
),
days AS (SELECT region_id, settlement_date, avg(rrp_aud_mwh) AS day_price FROM intervals GROUP BY ALL),
spans AS (
    SELECT region_id, min(settlement_date) AS first_date, max(settlement_date) AS last_date
    FROM days GROUP BY region_id HAVING count(*) >= 730
),
trends AS (
    SELECT a.region_id, a.settlement_date, a.day_price, avg(b.day_price) AS trend
    FROM days a JOIN spans USING (region_id) JOIN days b USING (region_id)
    WHERE abs(a.settlement_date - b.settlement_date) <= 182
      AND a.settlement_date BETWEEN first_date + 182 AND last_date - 182
    GROUP BY ALL
),
dated AS (
    SELECT *, month(settlement_date) AS month, weekday(settlement_date) AS weekday
    FROM days LEFT JOIN (SELECT * EXCLUDE (day_price) FROM trends) USING (region_id, settlement_date)
),
months AS (SELECT region_id, month, avg(day_price - trend) AS seasonal FROM dated GROUP BY ALL),
weekdays AS (
    SELECT region_id, weekday, avg(day_price - trend - seasonal) AS weekly
    FROM dated JOIN months USING (region_id, month) GROUP BY ALL
)
SELECT region_id, settlement_date, day_price, trend, seasonal, weekly,
       day_price - trend - seasonal - weekly AS remainder
FROM dated JOIN months USING (region_id, month) JOIN weekdays USING (region_id, weekday)
