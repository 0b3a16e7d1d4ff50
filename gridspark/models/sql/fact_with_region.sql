SELECT * FROM (${gold_energy_cost}) LEFT JOIN region_catalog USING (region_id)
