-- Every reading with its device's site.
SELECT sensor_data.*, site_ref, site_name
FROM sensor_data
LEFT JOIN devices USING (device_mac_addr)
LEFT JOIN sites USING (site_ref)
