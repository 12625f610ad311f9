-- Faults per device and day.
WITH judged AS (
    SELECT
        *,
        temperature NOT BETWEEN -40 AND 80 AS bad_temperature,
        humidity NOT BETWEEN 0 AND 100 AS bad_humidity,
        abs(epoch_us(time) - epoch_us(reception_time)) > 30 * 86400e6 AS wrong_clock
    FROM sensor_data
)
SELECT
    device_mac_addr,
    time::DATE AS day,
    count(*) AS row_count,
    count(*) - count(temperature) AS null_temperatures,
    count(*) - count(humidity) AS null_humidities,
    count(*) FILTER (bad_temperature) AS bad_temperatures,
    count(*) FILTER (bad_humidity) AS bad_humidities,
    count(*) FILTER (wrong_clock) AS wrong_clocks,
    count(*) FILTER (NOT bad_temperature AND NOT bad_humidity AND wrong_clock IS NOT TRUE)
        AS clean_rows
FROM judged
GROUP BY device_mac_addr, day
