-- Buckets before the hourly refresh window that hold a reading received since the snapshot are
-- recomputed. All others stay as they were at the snapshot.
WITH ingested AS {{ingest_readings}},
repaired AS (
    FROM (WITH sensor_data AS (FROM ingested) FROM {{buckets_of_both_widths}}) AS buckets
    SEMI JOIN ingested
        ON ingested.device_mac_addr = buckets.device_mac_addr
        AND time >= bucket_start
        AND time < bucket_end
        AND reception_time >= TIMESTAMPTZ '2024-01-30 18:10:00+00'
    WHERE bucket_start < TIMESTAMPTZ '2024-01-24 07:00:00+00'
)
FROM repaired
UNION ALL
FROM {{buckets_of_both_widths}}
ANTI JOIN repaired USING (width_minutes, device_mac_addr, bucket_start)
WHERE bucket_end <= TIMESTAMPTZ '2024-01-30 18:10:00+00'
