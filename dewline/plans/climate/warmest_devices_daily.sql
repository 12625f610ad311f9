-- The three highest daily peaks of each site.
WITH peaks AS (
    SELECT DISTINCT ON (device_mac_addr, time::DATE) *
    FROM {{good_temperatures}}
    ORDER BY temperature DESC, time
)
SELECT
    site_ref,
    time::DATE AS day,
    row_number() OVER (
        PARTITION BY site_ref, time::DATE ORDER BY temperature DESC, time, device_mac_addr
    )::INTEGER AS place,
    device_mac_addr,
    temperature AS peak_temperature,
    time AS peak_time
FROM peaks
JOIN devices USING (device_mac_addr)
WHERE site_ref IS NOT NULL
QUALIFY place <= 3
