-- Both kinds of row of one device over two weeks.
SELECT
    kind, time, device_mac_addr, temperature, humidity,
    rssi, free_heap, uptime, min_heap, ntp_sync, reception_time
FROM (
    SELECT 'data' AS kind, * FROM sensor_data
    UNION ALL BY NAME
    SELECT 'heartbeat' AS kind, * FROM device_heartbeats
)
WHERE device_mac_addr = '02:A7:5E:4B:1D:C3'
    AND time >= TIMESTAMPTZ '2024-01-16 18:10:00+00'
    AND time < TIMESTAMPTZ '2024-01-30 18:10:00+00'
