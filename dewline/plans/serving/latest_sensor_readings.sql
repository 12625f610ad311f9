-- Each device's reading with the greatest time.
SELECT device_mac_addr, * EXCLUDE (device_mac_addr)
FROM sensor_data
QUALIFY time = max(time) OVER (PARTITION BY device_mac_addr)
