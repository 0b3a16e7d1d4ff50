WITH hourly AS (
    SELECT region_id, settlement_date, hour_of_day,
           sum(price::DECIMAL(19, 5))::DOUBLE / count(*) AS mean
    FROM (${current_intervals})
    GROUP BY ALL
)
SELECT region_id, settlement_date, buy.hour_of_day AS charge_hour, buy.mean AS charge_price,
       sell.hour_of_day AS discharge_hour, sell.mean AS discharge_price,
       0.85 * sell.mean - buy.mean AS margin_aud
FROM hourly AS buy JOIN hourly AS sell USING (region_id, settlement_date)
WHERE buy.hour_of_day < sell.hour_of_day AND margin_aud > 0
QUALIFY row_number() OVER (
    PARTITION BY region_id, settlement_date
    ORDER BY margin_aud DESC, discharge_hour, charge_hour) = 1
