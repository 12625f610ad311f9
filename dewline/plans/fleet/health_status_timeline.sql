-- Adjacent periods of one status, merged and cut off at the snapshot.
SELECT
    device_mac_addr,
    min(since) AS status_start,
    max(least(until, TIMESTAMPTZ '2024-01-30 18:10:00+00')) AS status_end,
    health_status
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_mac_addr ORDER BY since)
            - row_number() OVER (PARTITION BY device_mac_addr, health_status ORDER BY since)
            AS stretch
    FROM {{status_after_each_heartbeat}}
    WHERE since < TIMESTAMPTZ '2024-01-30 18:10:00+00'
)
GROUP BY device_mac_addr, health_status, stretch
