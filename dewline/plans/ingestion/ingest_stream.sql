-- Both series, with the log's winning messages laid over the stored rows.
SELECT
    kind, time, device_mac_addr, temperature, humidity,
    rssi, free_heap, uptime, min_heap, ntp_sync, reception_time
FROM (
    SELECT * FROM {{winning_messages}}
    UNION ALL BY NAME
    SELECT *, 'data' AS kind FROM sensor_data
    UNION ALL BY NAME
    SELECT *, 'heartbeat' AS kind FROM device_heartbeats
)
QUALIFY row_number() OVER (PARTITION BY kind, device_mac_addr, time ORDER BY seq NULLS LAST) = 1
