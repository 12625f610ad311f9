-- Runs of equal readings: within one, the two row numbers keep their difference.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_mac_addr ORDER BY time)
            - row_number() OVER (PARTITION BY device_mac_addr, temperature, humidity ORDER BY time)
            AS run
    FROM sensor_data
    WHERE NOT isnan(temperature) AND NOT isnan(humidity)
)
SELECT
    device_mac_addr,
    min(time) AS run_start,
    max(time) AS run_end,
    count(*) AS reading_count,
    temperature,
    humidity
FROM numbered
GROUP BY device_mac_addr, temperature, humidity, run
HAVING reading_count >= 6 AND run_end >= run_start + INTERVAL 1 HOUR
