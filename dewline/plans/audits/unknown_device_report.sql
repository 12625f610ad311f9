-- Unregistered senders, matched with the registry by their letters and digits alone.
WITH arrivals AS (
    SELECT device_mac_addr, reception_time, seq AS reading_seq FROM reading_arrivals
    UNION ALL BY NAME
    SELECT device_mac_addr, reception_time, seq AS heartbeat_seq FROM heartbeat_arrivals
)
SELECT
    device_mac_addr,
    count(DISTINCT reading_seq) AS reading_count,
    count(DISTINCT heartbeat_seq) AS heartbeat_count,
    min(reception_time) AS first_seen,
    max(reception_time) AS last_seen,
    (
        SELECT min(known.device_mac_addr)
        FROM devices AS known
        WHERE upper(regexp_replace(known.device_mac_addr, '[^A-Za-z0-9]', '', 'g'))
            = nullif(upper(regexp_replace(arrivals.device_mac_addr, '[^A-Za-z0-9]', '', 'g')), '')
    ) AS likely_device
FROM arrivals
ANTI JOIN devices USING (device_mac_addr)
WHERE device_mac_addr IS NOT NULL
GROUP BY arrivals.device_mac_addr
