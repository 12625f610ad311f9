-- Each arrival beside the version before it.
WITH versions AS (
    SELECT * FROM sensor_data
    UNION ALL BY NAME
    SELECT DISTINCT *
    FROM reading_arrivals
    SEMI JOIN devices USING (device_mac_addr)
    WHERE time IS NOT NULL
)
SELECT
    seq,
    device_mac_addr,
    time,
    lag(temperature) OVER history AS old_temperature,
    lag(humidity) OVER history AS old_humidity,
    temperature AS new_temperature,
    humidity AS new_humidity,
    old_temperature IS DISTINCT FROM temperature OR old_humidity IS DISTINCT FROM humidity
        AS changed,
    lead(seq) OVER history IS NULL AS is_final
FROM versions
WINDOW history AS (PARTITION BY device_mac_addr, time ORDER BY seq NULLS FIRST)
QUALIFY row_number() OVER history > 1
