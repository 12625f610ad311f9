-- The hot readings that wait for the same cool one make up one alert.
WITH live AS (
    SELECT DISTINCT seq, device_mac_addr, reception_time, temperature
    FROM reading_arrivals
    SEMI JOIN devices USING (device_mac_addr)
    WHERE temperature BETWEEN -40 AND 80
        AND abs(epoch_us(time) - epoch_us(reception_time)) <= 1800000000
)
SELECT
    min(hot.seq) AS raised_seq,
    hot.device_mac_addr,
    arg_min(hot.reception_time, hot.seq) AS raised_at,
    cool.reception_time AS cleared_at,
    max(hot.temperature) AS peak_temperature
FROM (FROM live WHERE temperature > 28) AS hot
ASOF LEFT JOIN (FROM live WHERE temperature < 26) AS cool
    ON hot.device_mac_addr = cool.device_mac_addr AND hot.seq < cool.seq
GROUP BY hot.device_mac_addr, cool.seq, cool.reception_time
