-- The first, last, lowest and highest reading of each six hours.
SELECT
    device_mac_addr,
    time,
    temperature,
    row_number() OVER (bucket ORDER BY time) = 1 AS is_first,
    row_number() OVER (bucket ORDER BY time DESC) = 1 AS is_last,
    row_number() OVER (bucket ORDER BY temperature, time) = 1 AS is_min,
    row_number() OVER (bucket ORDER BY temperature DESC, time) = 1 AS is_max
FROM sensor_data
WHERE NOT isnan(temperature)
WINDOW bucket AS (PARTITION BY device_mac_addr, time_bucket(INTERVAL 6 HOURS, time))
QUALIFY is_first OR is_last OR is_min OR is_max
