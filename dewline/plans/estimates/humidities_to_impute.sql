-- Readings with a usable temperature whose humidity is unusable or lies in the held-out hour.
SELECT
    device_mac_addr,
    time,
    temperature,
    CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS held_out_humidity
FROM sensor_data
WHERE temperature BETWEEN -40 AND 80 AND (hour(time) = 13 OR held_out_humidity IS NULL)
