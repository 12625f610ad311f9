-- The hourly mean temperature of each device that has a site.
SELECT device_mac_addr, site_ref, date_trunc('hour', time) AS bucket_start, avg(temperature) AS mean
FROM {{good_temperatures}}
JOIN devices USING (device_mac_addr)
WHERE site_ref IS NOT NULL
GROUP BY ALL
