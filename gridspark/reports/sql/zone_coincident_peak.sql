SELECT interconnect_zone, settlement_month, region_id, settlement_ts AS peak_at,
       total::DOUBLE AS zone_demand_mw, demand AS demand_mw, rrp_aud_mwh,
       100 * demand / nullif(zone_demand_mw, 0) AS share_pct
FROM (
    SELECT *, sum(demand::DECIMAL(19, 5)) OVER (PARTITION BY interconnect_zone, settlement_ts)
               AS total
    FROM (${zoned_intervals})
)
QUALIFY rank() OVER (
    PARTITION BY interconnect_zone, settlement_month ORDER BY total DESC, settlement_ts) = 1
