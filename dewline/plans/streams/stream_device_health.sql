-- Each device's last heartbeat after the merge, judged at the end of the traffic.
SELECT
    device_mac_addr,
    time AS last_heartbeat,
    * EXCLUDE (device_mac_addr, time, reception_time, age),
    CASE WHEN age < 300 THEN 'online' WHEN age < 1800 THEN 'warning' ELSE 'offline' END
        AS health_status
FROM (
    SELECT *, epoch(TIMESTAMPTZ '2024-01-31 06:10:00+00' - time) AS age FROM {{upsert_heartbeats}}
)
QUALIFY time = max(time) OVER (PARTITION BY device_mac_addr)
