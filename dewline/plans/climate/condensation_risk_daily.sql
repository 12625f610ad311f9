-- Dew points by the Magnus formula, per device and day.
WITH air AS (
    SELECT
        device_mac_addr,
        time,
        temperature::DOUBLE AS celsius,
        ln(humidity::DOUBLE / 100) + 17.62 * celsius / (243.12 + celsius) AS vapour,
        243.12 * vapour / (17.62 - vapour) AS dew_point
    FROM sensor_data
    WHERE temperature BETWEEN -40 AND 80 AND humidity > 0 AND humidity <= 100
)
SELECT
    device_mac_addr,
    time::DATE AS day,
    count(*) AS reading_count,
    avg(dew_point) AS avg_dew_point,
    max(dew_point) AS max_dew_point,
    count(*) FILTER (celsius - dew_point < 2) AS risk_count,
    risk_count / reading_count AS risk_share
FROM air
GROUP BY device_mac_addr, day
