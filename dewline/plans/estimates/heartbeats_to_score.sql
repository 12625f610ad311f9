-- The last day's heartbeats whose outcome is known, with that outcome.
SELECT
    device_mac_addr,
    time,
    (lead(time) OVER series <= time + INTERVAL 30 MINUTES) IS NOT TRUE AS went_offline
FROM device_heartbeats
WINDOW series AS (PARTITION BY device_mac_addr ORDER BY time)
QUALIFY time >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AND time < TIMESTAMPTZ '2024-01-30 17:40:00+00'
