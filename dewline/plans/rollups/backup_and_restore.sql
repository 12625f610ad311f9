-- The six tables at the snapshot, without the expired raw days.
WITH stored (table_name, time, measurement_count, stamp) AS (
    SELECT 'sites', NULL::TIMESTAMPTZ, NULL::BIGINT, updated_at FROM sites
    UNION ALL
    SELECT 'devices', NULL, NULL, updated_at FROM devices
    UNION ALL
    SELECT 'sensor_data', time, NULL, reception_time
    FROM sensor_data WHERE time >= TIMESTAMPTZ '2023-01-30 00:00:00+00'
    UNION ALL
    SELECT 'device_heartbeats', time, NULL, reception_time
    FROM device_heartbeats WHERE time >= TIMESTAMPTZ '2023-07-30 00:00:00+00'
    UNION ALL
    SELECT 'sensor_data_hourly', bucket_start, measurement_count, bucket_end
    FROM {{sensor_data_hourly}}
    UNION ALL
    SELECT 'sensor_data_semi_hourly', bucket_start, measurement_count, bucket_end
    FROM {{sensor_data_semi_hourly}}
)
SELECT
    table_name,
    coalesce(strftime(time, '%Y-%m-%d'), 'all') AS chunk,
    count(*) AS row_count,
    sum(measurement_count)::BIGINT AS measurement_count,
    max(stamp) AS newest
FROM stored
GROUP BY ALL
