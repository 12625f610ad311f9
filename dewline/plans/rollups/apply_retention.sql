-- A day survives whole if it is the cutoff's day or a later one.
WITH stored AS (
    SELECT 'sensor_data' AS table_name, time, INTERVAL 1 YEAR AS kept_for FROM sensor_data
    UNION ALL
    SELECT 'device_heartbeats', time, INTERVAL 6 MONTHS FROM device_heartbeats
)
SELECT
    table_name,
    time::DATE AS day,
    count(*) AS rows_before,
    count(*) FILTER (time::DATE >= DATE '2024-01-30' - kept_for) AS rows_after
FROM stored
GROUP BY table_name, day
