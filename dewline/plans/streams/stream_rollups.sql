-- Both rollups of the winning arrivals, inside the refresh window.
WITH sensor_data AS {{last_write_wins}}
FROM {{buckets_of_both_widths}}
WHERE bucket_start >= TIMESTAMPTZ '2024-01-24 06:10:00+00'
    AND bucket_end <= TIMESTAMPTZ '2024-01-31 06:10:00+00'
