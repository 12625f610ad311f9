-- The last admitted arrival of each device and time.
SELECT DISTINCT ON (device_mac_addr, time) *
FROM reading_arrivals
SEMI JOIN devices USING (device_mac_addr)
WHERE time IS NOT NULL
ORDER BY seq DESC
