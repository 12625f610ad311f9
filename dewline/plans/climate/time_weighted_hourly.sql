-- Each temperature holds until the next one or for 30 minutes, split at full hours.
WITH holds AS (
    SELECT *, least(lead(time) OVER series, time + INTERVAL 30 MINUTES) AS until
    FROM {{good_temperatures}}
    WINDOW series AS (PARTITION BY device_mac_addr ORDER BY time)
),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', time), until, INTERVAL 1 HOUR)) AS bucket_start
    FROM holds
),
parts AS (
    SELECT
        *,
        epoch(least(until, bucket_start + INTERVAL 1 HOUR) - greatest(time, bucket_start)) AS held
    FROM hours
)
SELECT
    device_mac_addr,
    bucket_start,
    sum(held) AS covered_seconds,
    sum(temperature * held) / sum(held) AS weighted_temperature
FROM parts
GROUP BY ALL
