-- Readings per device in or after the last 24 hours.
SELECT device_mac_addr, count(*) AS nb_measurements
FROM sensor_data
WHERE time > TIMESTAMPTZ '2024-01-29 18:10:00+00'
GROUP BY ALL
