SELECT region_id, settlement_date, count(message_id) AS live_intervals,
       count(*) - count(price) AS only_live, count(*) - count(message_id) AS only_archive,
       count(*) FILTER (live.rrp_aud_mwh <> price OR live.total_demand_mw <> demand) AS differing,
       sum(live.rrp_aud_mwh * live.total_demand_mw - price * demand) * 5 / 60 AS cost_difference_aud
FROM (${latest_messages}) AS live
FULL JOIN (${current_intervals}) USING (region_id, settlement_date, settlement_ts)
GROUP BY region_id, settlement_date
HAVING count(message_id) > 0
