-- Statistics per device and hour, counting rows.
SELECT
    device_mac_addr,
    date_trunc('hour', time) AS bucket_start,
    bucket_start + INTERVAL 1 HOUR AS bucket_end,
    avg(temperature) AS avg_temperature,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    avg(humidity) AS avg_humidity,
    min(humidity) AS min_humidity,
    max(humidity) AS max_humidity,
    count(*) AS measurement_count
FROM sensor_data
GROUP BY device_mac_addr, bucket_start
