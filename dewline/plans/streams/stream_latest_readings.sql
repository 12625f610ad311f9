-- Each device's winning arrival with the greatest time.
SELECT device_mac_addr, time, temperature, humidity, reception_time
FROM {{last_write_wins}}
QUALIFY time = max(time) OVER (PARTITION BY device_mac_addr)
