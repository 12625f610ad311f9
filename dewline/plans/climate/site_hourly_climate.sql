-- Site statistics from each device's own hourly statistics.
WITH device_hours AS (
    SELECT
        device_mac_addr,
        date_trunc('hour', time) AS bucket_start,
        count(*) AS readings,
        list(temperature) FILTER (temperature BETWEEN -40 AND 80) AS temperatures,
        avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity
    FROM sensor_data
    GROUP BY ALL
)
SELECT
    site_ref,
    bucket_start,
    count(*) AS device_count,
    sum(readings)::BIGINT AS measurement_count,
    avg(list_avg(temperatures)) AS avg_temperature,
    min(list_min(temperatures)) AS min_temperature,
    max(list_max(temperatures)) AS max_temperature,
    avg(mean_humidity) AS avg_humidity
FROM device_hours
JOIN devices USING (device_mac_addr)
WHERE site_ref IS NOT NULL
GROUP BY ALL
