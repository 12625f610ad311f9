-- Values of a foreign key that the parent table lacks.
WITH site_uses AS (
    SELECT 'devices' AS child_table, site_ref FROM devices
    UNION ALL SELECT 'device_requests', site_ref FROM device_requests
),
device_uses AS (
    SELECT 'sensor_data' AS child_table, device_mac_addr FROM sensor_data
    UNION ALL SELECT 'device_heartbeats', device_mac_addr FROM device_heartbeats
    UNION ALL SELECT 'reading_arrivals', device_mac_addr FROM reading_arrivals
    UNION ALL SELECT 'heartbeat_arrivals', device_mac_addr FROM heartbeat_arrivals
)
SELECT child_table, missing_key, count(*) AS row_count
FROM (
    SELECT child_table, site_ref AS missing_key FROM site_uses ANTI JOIN sites USING (site_ref)
    UNION ALL
    SELECT child_table, device_mac_addr FROM device_uses ANTI JOIN devices USING (device_mac_addr)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
