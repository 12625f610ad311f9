-- New temperatures against the earlier ones of their device and hour of day.
WITH points AS (
    SELECT *, hour(time) AS hour_of_day, time >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AS is_new
    FROM {{good_temperatures}}
),
baselines AS (
    SELECT
        device_mac_addr, hour_of_day, avg(temperature) AS mean, stddev_samp(temperature) AS spread
    FROM points
    WHERE NOT is_new
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT
    device_mac_addr,
    time,
    temperature,
    mean AS expected_temperature,
    (temperature - mean) / greatest(spread, 0.5) AS score
FROM points
LEFT JOIN baselines USING (device_mac_addr, hour_of_day)
WHERE is_new
