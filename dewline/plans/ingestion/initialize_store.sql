-- Rows that load and rows that break a length or a foreign key, per table and day.
WITH site_rows AS (
    SELECT site_ref, length(site_ref) <= 50 AND coalesce(length(site_name), 0) <= 255 AS loads
    FROM sites
),
device_rows AS (
    SELECT
        device_mac_addr,
        length(device_mac_addr) <= 17 AND (site_ref IS NULL OR site_rows.loads IS TRUE) AS loads
    FROM devices
    LEFT JOIN site_rows USING (site_ref)
),
all_rows AS (
    SELECT 'sites' AS table_name, 'all' AS chunk, loads FROM site_rows
    UNION ALL
    SELECT 'devices', 'all', loads FROM device_rows
    UNION ALL
    SELECT 'sensor_data', time::DATE::VARCHAR, loads IS TRUE
    FROM sensor_data LEFT JOIN device_rows USING (device_mac_addr)
    UNION ALL
    SELECT 'device_heartbeats', time::DATE::VARCHAR, loads IS TRUE
    FROM device_heartbeats LEFT JOIN device_rows USING (device_mac_addr)
)
SELECT
    table_name,
    chunk,
    count(*) FILTER (loads) AS loaded_rows,
    count(*) FILTER (NOT loads) AS refused_rows
FROM all_rows
GROUP BY ALL
