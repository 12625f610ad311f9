-- Each reading joined with its device's heartbeats of the five minutes up to its reception.
SELECT
    r.seq,
    r.device_mac_addr,
    r.reception_time,
    r.temperature,
    count(DISTINCT h.seq) AS heartbeat_count,
    min(nullif(h.rssi, -999)) AS weakest_rssi
FROM reading_arrivals AS r
LEFT JOIN heartbeat_arrivals AS h
    ON h.device_mac_addr = r.device_mac_addr
    AND h.reception_time BETWEEN r.reception_time - INTERVAL 5 MINUTES AND r.reception_time
WHERE r.device_mac_addr IS NOT NULL
GROUP BY ALL
