-- The rollups still describe the original readings, whether or not those have expired.
SELECT
    device_mac_addr,
    time::DATE AS day,
    count(*) FILTER (time::DATE >= DATE '2024-01-27') AS raw_rows,
    count(*) AS hourly_count,
    count(temperature) AS semi_hourly_count,
    max(temperature) AS max_temperature
FROM sensor_data
GROUP BY device_mac_addr, day
