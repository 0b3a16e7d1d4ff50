SELECT * FROM (${usable_messages})
QUALIFY row_number() OVER (
    PARTITION BY region_id, settlement_ts ORDER BY published_at DESC, message_id DESC) = 1
