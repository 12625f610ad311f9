-- All usable values of each site and measure in ascending order, which the quantiles come from.
SELECT site_ref, measure, list(value ORDER BY value) AS ascending
FROM (UNPIVOT sensor_data ON temperature, humidity INTO NAME measure VALUE value)
JOIN devices USING (device_mac_addr)
WHERE site_ref IS NOT NULL
    AND if(measure = 'temperature', value BETWEEN -40 AND 80, value BETWEEN 0 AND 100)
GROUP BY ALL
