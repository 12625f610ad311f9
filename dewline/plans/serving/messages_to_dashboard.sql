-- One row per registered device, from both series after ingestion.
WITH ingested AS {{ingest_stream}},
latest AS (
    FROM ingested QUALIFY time = max(time) OVER (PARTITION BY kind, device_mac_addr)
),
closed_hours AS (
    SELECT device_mac_addr, count(*) AS readings, max(temperature) AS max_temperature
    FROM ingested
    WHERE kind = 'data'
        AND time >= TIMESTAMPTZ '2024-01-30 07:00:00+00'
        AND time < TIMESTAMPTZ '2024-01-31 06:00:00+00'
    GROUP BY ALL
)
SELECT
    device_mac_addr,
    site_ref,
    reading.time AS last_reading,
    reading.temperature,
    reading.humidity,
    heartbeat.time AS last_heartbeat,
    CASE
        WHEN heartbeat.time > TIMESTAMPTZ '2024-01-31 06:05:00+00' THEN 'online'
        WHEN heartbeat.time > TIMESTAMPTZ '2024-01-31 05:40:00+00' THEN 'warning'
        WHEN heartbeat.time IS NOT NULL THEN 'offline'
    END AS health_status,
    coalesce(readings, 0) AS measurement_count,
    max_temperature
FROM devices
LEFT JOIN (FROM latest WHERE kind = 'data') AS reading USING (device_mac_addr)
LEFT JOIN (FROM latest WHERE kind = 'heartbeat') AS heartbeat USING (device_mac_addr)
LEFT JOIN closed_hours USING (device_mac_addr)
