-- Statistics per device and half hour, counting temperatures.
SELECT
    device_mac_addr,
    time_bucket(INTERVAL 30 MINUTES, time) AS bucket_start,
    bucket_start + INTERVAL 30 MINUTES AS bucket_end,
    count(temperature) AS measurement_count,
    avg(temperature) AS avg_temperature,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    avg(humidity) AS avg_humidity,
    min(humidity) AS min_humidity,
    max(humidity) AS max_humidity
FROM sensor_data
GROUP BY device_mac_addr, bucket_start
