-- Each reading with the last heartbeat at or before it.
SELECT
    r.device_mac_addr,
    r.time,
    temperature,
    humidity,
    h.time AS heartbeat_time,
    rssi,
    uptime,
    ntp_sync,
    CASE
        WHEN h.time > r.time - INTERVAL 5 MINUTES THEN 'online'
        WHEN h.time > r.time - INTERVAL 30 MINUTES THEN 'warning'
        WHEN h.time IS NOT NULL THEN 'offline'
    END AS health_status
FROM sensor_data AS r
ASOF LEFT JOIN device_heartbeats AS h ON r.device_mac_addr = h.device_mac_addr AND r.time >= h.time
