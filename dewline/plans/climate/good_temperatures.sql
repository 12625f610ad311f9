-- Readings whose temperature the probe can have measured.
SELECT device_mac_addr, time, temperature
FROM sensor_data
WHERE temperature BETWEEN -40 AND 80
