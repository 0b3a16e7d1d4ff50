"""Reports on prices, demand, spikes, zones and procurement. Values are not rounded.

Reports on silver rows take the output of `silver.drop_null_keys` and count duplicates, as the daily
fact table does. Reports on intervals take the output of `silver.current`, which is deduplicated to
one row per region and timestamp.
"""
