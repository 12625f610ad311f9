-- One overview row per registered device.
SELECT
    device_mac_addr,
    site_name,
    latest.time AS last_reading,
    latest.temperature,
    health_status,
    coalesce(counts.all_rows, 0) AS reading_count,
    coalesce(counts.temperatures, 0) AS temperature_count
FROM devices
LEFT JOIN sites USING (site_ref)
LEFT JOIN {{latest_sensor_readings}} AS latest USING (device_mac_addr)
LEFT JOIN {{device_health}} USING (device_mac_addr)
LEFT JOIN (
    SELECT device_mac_addr, count(*) AS all_rows, count(temperature) AS temperatures
    FROM sensor_data
    GROUP BY ALL
) AS counts USING (device_mac_addr)
