-- What an uninterrupted run stores in an empty store, by the message behind each row.
SELECT
    seq,
    CASE
        WHEN reject_reason IS NOT NULL THEN 'rejected_messages'
        WHEN kind = 'data' THEN 'sensor_data'
        ELSE 'device_heartbeats'
    END AS table_name,
    CASE WHEN reject_reason IS NULL THEN m.device_mac_addr END AS device_mac_addr,
    CASE WHEN reject_reason IS NULL THEN m.time END AS time,
    received_at,
    reject_reason
FROM {{checked_messages}} AS m
QUALIFY reject_reason IS NOT NULL
    OR seq = max(seq) OVER (PARTITION BY reject_reason, kind, m.device_mac_addr, m.time)
