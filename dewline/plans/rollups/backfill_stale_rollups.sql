-- Hours before the refresh window in which the merge added or changed a reading.
SELECT
    device_mac_addr,
    date_trunc('hour', time) AS bucket_start,
    count(*) FILTER (was_stored IS NULL) AS added_rows,
    count(*) FILTER (
        was_stored AND (
            merged.temperature IS DISTINCT FROM stored.temperature
            OR merged.humidity IS DISTINCT FROM stored.humidity
        )
    ) AS changed_rows,
    count(*) AS measurement_count,
    avg(merged.temperature) AS avg_temperature,
    avg(merged.humidity) AS avg_humidity
FROM {{upsert_readings}} AS merged
LEFT JOIN (SELECT *, true AS was_stored FROM sensor_data) AS stored USING (device_mac_addr, time)
GROUP BY device_mac_addr, bucket_start
HAVING bucket_start < TIMESTAMPTZ '2024-01-24 06:10:00+00' AND added_rows + changed_rows > 0
