SELECT * FROM (${current_intervals}) JOIN region_catalog USING (region_id)
WHERE interconnect_zone IS NOT NULL
