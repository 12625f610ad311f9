-- Runs above 28 degrees that last 30 minutes. A cooler reading or a long pause ends a run.
WITH marked AS (
    SELECT *, temperature <= 28 OR time > lag(time) OVER series + INTERVAL 30 MINUTES AS breaks
    FROM {{good_temperatures}}
    WINDOW series AS (PARTITION BY device_mac_addr ORDER BY time)
),
numbered AS (
    SELECT *, sum(if(breaks, 1, 0)) OVER (PARTITION BY device_mac_addr ORDER BY time) AS run
    FROM marked
)
SELECT
    device_mac_addr,
    site_ref,
    min(time) AS excursion_start,
    max(time) AS excursion_end,
    count(*) AS reading_count,
    max(temperature) AS peak_temperature,
    first(time ORDER BY temperature DESC, time) AS peak_time
FROM numbered
LEFT JOIN devices USING (device_mac_addr)
WHERE temperature > 28
GROUP BY device_mac_addr, site_ref, run
HAVING excursion_end >= excursion_start + INTERVAL 30 MINUTES
