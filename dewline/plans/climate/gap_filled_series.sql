-- Observed half hours, and those between two that are at most 12 steps apart.
WITH observed AS (
    SELECT
        device_mac_addr, time_bucket(INTERVAL 30 MINUTES, time) AS opens, avg(temperature) AS mean
    FROM {{good_temperatures}}
    GROUP BY ALL
),
spans AS (
    SELECT
        *,
        lead(mean, 1, mean) OVER series AS next_mean,
        coalesce(epoch(lead(opens) OVER series - opens) / 1800, 1)::BIGINT AS steps
    FROM observed
    WINDOW series AS (PARTITION BY device_mac_addr ORDER BY opens)
)
SELECT
    device_mac_addr,
    opens + to_minutes(30 * step) AS bucket_start,
    step > 0 AS filled,
    mean AS carried_temperature,
    mean + (next_mean - mean) * step / steps AS interpolated_temperature
FROM (SELECT *, unnest(range(if(steps <= 12, steps, 1))) AS step FROM spans)
