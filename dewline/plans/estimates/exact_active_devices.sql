-- The true numbers of active devices, which the sketches estimate.
WITH activity AS (
    SELECT time::DATE AS active_on, device_mac_addr, count(*) AS sent
    FROM (
        SELECT time, device_mac_addr FROM sensor_data
        UNION ALL
        SELECT time, device_mac_addr FROM device_heartbeats
    )
    GROUP BY ALL
)
SELECT
    day,
    (sum(sent) FILTER (active_on = day))::BIGINT AS row_count,
    count(*) FILTER (active_on = day) AS active_devices,
    count(DISTINCT device_mac_addr) AS active_devices_7d
FROM (SELECT DISTINCT active_on AS day FROM activity)
JOIN activity ON active_on BETWEEN day - 6 AND day
GROUP BY day
