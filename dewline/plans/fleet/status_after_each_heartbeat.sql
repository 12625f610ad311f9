-- The statuses that each heartbeat gives rise to until the next. The very last has no end.
WITH beats AS (
    SELECT
        device_mac_addr,
        time,
        lead(time) OVER (PARTITION BY device_mac_addr ORDER BY time) AS next_time,
        least(time + INTERVAL 5 MINUTES, next_time) AS warning_at,
        least(time + INTERVAL 30 MINUTES, next_time) AS offline_at
    FROM device_heartbeats
)
FROM (
    SELECT
        device_mac_addr,
        unnest([time, warning_at, offline_at]) AS since,
        unnest([warning_at, offline_at, next_time]) AS until,
        unnest(['online', 'warning', 'offline']) AS health_status
    FROM beats
)
WHERE since IS DISTINCT FROM until
