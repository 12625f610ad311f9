-- Statistics per device and period, straight from the raw readings.
SELECT
    device_mac_addr,
    grain,
    date_trunc(grain, time::DATE)::DATE AS period_start,
    count(*) AS measurement_count,
    count(DISTINCT date_trunc('hour', time)) AS hours_covered,
    avg(temperature) AS avg_temperature,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    avg(humidity) AS avg_humidity,
    min(humidity) AS min_humidity,
    max(humidity) AS max_humidity
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM sensor_data)
GROUP BY ALL
