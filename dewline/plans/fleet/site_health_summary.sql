-- Devices per site and status. Those without a known site fall into the group of nulls.
SELECT
    sites.site_ref,
    site_name,
    count(devices.id) AS device_count,
    count(*) FILTER (health_status = 'online') AS online_count,
    count(*) FILTER (health_status = 'warning') AS warning_count,
    count(*) FILTER (health_status = 'offline') AS offline_count,
    count(devices.id) FILTER (health_status IS NULL) AS never_seen_count
FROM devices
LEFT JOIN {{device_health}} USING (device_mac_addr)
FULL JOIN sites ON sites.site_ref = devices.site_ref
GROUP BY ALL
