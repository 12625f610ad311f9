-- Devices with a kind of row not received in the 24 hours before the snapshot.
WITH judged AS (
    SELECT
        device_mac_addr,
        site_ref,
        r.received AS last_reading_received,
        h.received AS last_heartbeat_received,
        (r.received > TIMESTAMPTZ '2024-01-29 18:10:00+00') IS NOT TRUE AS no_readings,
        (h.received > TIMESTAMPTZ '2024-01-29 18:10:00+00') IS NOT TRUE AS no_heartbeats
    FROM devices
    LEFT JOIN (
        SELECT device_mac_addr, max(reception_time) AS received FROM sensor_data GROUP BY ALL
    ) AS r USING (device_mac_addr)
    LEFT JOIN (
        SELECT device_mac_addr, max(reception_time) AS received FROM device_heartbeats GROUP BY ALL
    ) AS h USING (device_mac_addr)
    WHERE (created_at > TIMESTAMPTZ '2024-01-30 18:10:00+00') IS NOT TRUE
)
SELECT
    * EXCLUDE (no_readings, no_heartbeats),
    if(no_readings AND no_heartbeats, 'both', if(no_readings, 'readings', 'heartbeats')) AS silence
FROM judged
WHERE no_readings OR no_heartbeats
