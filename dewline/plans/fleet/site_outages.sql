-- Pauses of more than 30 minutes in the pooled heartbeats of a site.
WITH heard AS (
    SELECT site_ref, device_mac_addr, reception_time
    FROM device_heartbeats
    JOIN devices USING (device_mac_addr)
    WHERE site_ref IS NOT NULL AND reception_time IS NOT NULL
),
outages AS (
    SELECT
        site_ref,
        reception_time AS last_heard,
        lead(reception_time) OVER (PARTITION BY site_ref ORDER BY reception_time) AS next_heard,
        (epoch_us(next_heard) - epoch_us(last_heard)) / 1e6 AS silent_seconds
    FROM heard
    QUALIFY silent_seconds > 1800
)
SELECT
    outages.*,
    count(DISTINCT device_mac_addr) FILTER (reception_time <= last_heard) AS devices_before,
    count(DISTINCT device_mac_addr) FILTER (reception_time >= next_heard) AS devices_after
FROM outages
JOIN heard USING (site_ref)
WHERE reception_time BETWEEN last_heard - INTERVAL 30 MINUTES AND next_heard + INTERVAL 30 MINUTES
GROUP BY ALL
