-- Each device's state at three instants, with the arrivals received before each.
WITH instants AS (
    SELECT TIMESTAMPTZ '2024-01-30 18:10:00+00' + to_hours(unnest([0, 6, 12])) AS as_of
),
reading_versions AS (
    SELECT as_of, sensor_data.* FROM instants, sensor_data
    UNION ALL BY NAME
    FROM instants JOIN reading_arrivals ON reception_time < as_of AND time IS NOT NULL
),
heartbeat_versions AS (
    SELECT as_of, device_heartbeats.* FROM instants, device_heartbeats
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(rssi, -999) AS rssi)
    FROM instants JOIN heartbeat_arrivals ON reception_time < as_of AND time IS NOT NULL
),
readings AS (
    SELECT DISTINCT ON (as_of, device_mac_addr)
        *, count(DISTINCT time) OVER (PARTITION BY as_of, device_mac_addr) AS stored
    FROM reading_versions
    ORDER BY time DESC, seq DESC NULLS LAST
),
heartbeats AS (
    SELECT DISTINCT ON (as_of, device_mac_addr) *, epoch(as_of - time) AS age
    FROM heartbeat_versions
    ORDER BY time DESC, seq DESC NULLS LAST
)
SELECT
    as_of,
    device_mac_addr,
    readings.time AS last_reading,
    temperature,
    humidity,
    heartbeats.time AS last_heartbeat,
    rssi,
    CASE WHEN age < 300 THEN 'online' WHEN age < 1800 THEN 'warning' WHEN age >= 1800 THEN 'offline'
        END AS health_status,
    coalesce(stored, 0) AS reading_count
FROM (FROM instants, devices)
LEFT JOIN readings USING (as_of, device_mac_addr)
LEFT JOIN heartbeats USING (as_of, device_mac_addr)
