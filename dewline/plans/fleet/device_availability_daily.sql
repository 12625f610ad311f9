-- Online and warning periods, split at midnight and added up per day.
WITH days AS (
    SELECT *, unnest(range(date_trunc('day', since), until, INTERVAL 1 DAY)) AS midnight
    FROM {{status_after_each_heartbeat}}
    WHERE health_status != 'offline'
),
parts AS (
    SELECT *, epoch(least(until, midnight + INTERVAL 1 DAY) - greatest(since, midnight)) AS lasted
    FROM days
)
SELECT
    device_mac_addr,
    midnight::DATE AS day,
    count(*) FILTER (health_status = 'online' AND since >= midnight) AS heartbeat_count,
    sum(if(health_status = 'online', lasted, 0)) AS online_seconds,
    sum(if(health_status = 'warning', lasted, 0)) AS warning_seconds,
    sum(lasted) / 86400 AS availability
FROM parts
GROUP BY device_mac_addr, midnight
