-- Daily sums and counts per band of a relation named series.
SELECT region_id, settlement_date, time_of_use_band = 'peak' AS is_peak,
       sum(price) AS total, count(*) AS n
FROM series
GROUP BY ALL
