-- The heartbeats of one site's devices.
SELECT device_heartbeats.*, site_ref
FROM device_heartbeats
JOIN devices USING (device_mac_addr)
WHERE site_ref = 'LOC-0000001'
