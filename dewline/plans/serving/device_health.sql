-- Each device's last heartbeat, judged by its age at the snapshot.
SELECT
    device_mac_addr,
    time AS last_heartbeat,
    * EXCLUDE (device_mac_addr, time, reception_time, age),
    CASE WHEN age < 300 THEN 'online' WHEN age < 1800 THEN 'warning' ELSE 'offline' END
        AS health_status
FROM (SELECT *, epoch(TIMESTAMPTZ '2024-01-30 18:10:00+00' - time) AS age FROM device_heartbeats)
QUALIFY time = max(time) OVER (PARTITION BY device_mac_addr)
