-- Everything that each device reaches through shared boot minutes at its site.
WITH RECURSIVE boots AS (
    SELECT DISTINCT
        device_mac_addr, site_ref, floor((epoch_us(time) / 1e6 - uptime) / 60) AS boot_minute
    FROM device_heartbeats
    JOIN devices USING (device_mac_addr)
    WHERE ntp_sync AND uptime > 0
),
reach AS (
    SELECT device_mac_addr, site_ref, device_mac_addr AS reached FROM devices
    UNION
    SELECT reach.device_mac_addr, reach.site_ref, far.device_mac_addr
    FROM reach
    JOIN boots AS near ON near.device_mac_addr = reach.reached
    JOIN boots AS far ON far.site_ref = near.site_ref AND far.boot_minute = near.boot_minute
)
SELECT device_mac_addr, site_ref, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY ALL
