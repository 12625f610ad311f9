-- Statistics of the measured signal strengths per site and day.
SELECT
    site_ref,
    time::DATE AS day,
    count(*) AS heartbeat_count,
    count(*) - count(signal) AS missing_count,
    avg(signal) AS avg_rssi,
    median(signal::DOUBLE) AS median_rssi,
    min(signal) AS min_rssi,
    count(DISTINCT device_mac_addr) FILTER (signal < -80) AS weak_devices
FROM (SELECT *, nullif(rssi, -999) AS signal FROM device_heartbeats)
JOIN devices USING (device_mac_addr)
WHERE site_ref IS NOT NULL
GROUP BY ALL
