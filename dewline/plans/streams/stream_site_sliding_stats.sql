-- Each winning arrival with a usable temperature falls in four windows of its site.
SELECT
    site_ref,
    time_bucket(INTERVAL 15 MINUTES, time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS reading_count,
    count(DISTINCT device_mac_addr) AS device_count,
    avg(temperature) AS avg_temperature,
    max(temperature) AS max_temperature
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {{last_write_wins}})
JOIN devices USING (device_mac_addr)
WHERE site_ref IS NOT NULL AND temperature BETWEEN -40 AND 80
GROUP BY site_ref, window_start
