WITH paired AS (
    SELECT region_id, settlement_ts, stored, message,
           CASE WHEN stored.ingested_at IS NULL THEN 'inserted'
                WHEN message.published_at
                     > coalesce(try_cast(stored.ingested_at AS TIMESTAMP), '-infinity')
                THEN 'updated' ELSE 'kept' END AS merge_action
    FROM (${current_intervals}) AS stored
    FULL JOIN (${latest_messages}) AS message USING (region_id, settlement_ts)
)
SELECT region_id, settlement_ts,
       if(merge_action = 'kept', stored.rrp_aud_mwh, message.rrp_aud_mwh) AS rrp_aud_mwh,
       if(merge_action = 'kept', stored.total_demand_mw, message.total_demand_mw)
           AS total_demand_mw,
       merge_action, if(merge_action = 'kept', NULL, message.message_id) AS message_id
FROM paired
