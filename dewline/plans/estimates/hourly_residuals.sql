-- Each device's hourly means less their average at that hour of day, which level shifts split.
WITH means AS (
    SELECT device_mac_addr, date_trunc('hour', time) AS opens, avg(temperature) AS mean
    FROM {{good_temperatures}}
    WHERE year(time) BETWEEN 2000 AND 2029
    GROUP BY ALL
)
SELECT
    device_mac_addr,
    list(opens ORDER BY opens) AS hours,
    list(residual ORDER BY opens) AS residuals
FROM (
    SELECT *, mean - avg(mean) OVER (PARTITION BY device_mac_addr, hour(opens)) AS residual
    FROM means
)
GROUP BY device_mac_addr
