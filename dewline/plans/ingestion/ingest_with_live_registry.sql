-- A reading is admitted if its device had been registered when it was received.
SELECT DISTINCT
    seq,
    device_mac_addr,
    time,
    reception_time,
    id IS NOT NULL AND (created_at IS NULL OR created_at <= reception_time) AS admitted
FROM reading_arrivals
LEFT JOIN devices USING (device_mac_addr)
WHERE time IS NOT NULL AND device_mac_addr IS NOT NULL
