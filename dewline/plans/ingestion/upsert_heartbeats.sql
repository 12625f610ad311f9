-- The winning arrivals with their defaults, and the stored heartbeats that none of them replaces.
WITH winners AS (
    SELECT DISTINCT ON (device_mac_addr, time)
        time,
        device_mac_addr,
        coalesce(rssi, -999) AS rssi,
        coalesce(free_heap, 0) AS free_heap,
        coalesce(uptime, 0) AS uptime,
        coalesce(min_heap, 0) AS min_heap,
        ntp_sync,
        reception_time
    FROM heartbeat_arrivals
    SEMI JOIN devices USING (device_mac_addr)
    WHERE time IS NOT NULL
    ORDER BY seq DESC
)
SELECT * FROM winners
UNION ALL
SELECT * FROM device_heartbeats ANTI JOIN winners USING (device_mac_addr, time)
