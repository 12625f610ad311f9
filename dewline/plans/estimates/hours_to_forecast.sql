-- The closed hours of the last day that follow an hour with a mean.
WITH means AS (
    SELECT device_mac_addr, date_trunc('hour', time) AS bucket_start, avg(temperature) AS mean
    FROM {{good_temperatures}}
    GROUP BY ALL
)
SELECT
    means.device_mac_addr,
    means.bucket_start,
    means.mean AS actual_temperature,
    earlier.mean AS previous_temperature
FROM means
JOIN means AS earlier
    ON earlier.device_mac_addr = means.device_mac_addr
    AND earlier.bucket_start = means.bucket_start - INTERVAL 1 HOUR
WHERE means.bucket_start >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
    AND means.bucket_start < TIMESTAMPTZ '2024-01-30 18:00:00+00'
