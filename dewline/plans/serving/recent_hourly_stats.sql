-- Hourly buckets that start in or after the last 24 hours.
FROM {{sensor_data_hourly}}
WHERE bucket_start > TIMESTAMPTZ '2024-01-29 18:10:00+00'
