-- The winning arrivals, and the stored readings that none of them replaces.
WITH winners AS {{last_write_wins}}
SELECT * EXCLUDE (seq) FROM winners
UNION ALL
SELECT * FROM sensor_data ANTI JOIN winners USING (device_mac_addr, time)
