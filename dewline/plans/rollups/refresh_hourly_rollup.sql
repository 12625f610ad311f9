-- Buckets inside the refresh window come from the merged readings, the others from the snapshot.
WITH merged AS {{upsert_readings}},
refreshed AS (
    WITH sensor_data AS (FROM merged)
    FROM {{sensor_data_hourly}}
    WHERE bucket_start >= TIMESTAMPTZ '2024-01-24 06:10:00+00'
        AND bucket_end <= TIMESTAMPTZ '2024-01-31 06:10:00+00'
)
FROM refreshed
UNION ALL
FROM {{sensor_data_hourly}}
ANTI JOIN refreshed USING (device_mac_addr, bucket_start)
WHERE bucket_end <= TIMESTAMPTZ '2024-01-30 18:10:00+00'
