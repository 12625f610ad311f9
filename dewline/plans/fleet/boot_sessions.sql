-- One row per device and session.
SELECT
    device_mac_addr,
    session_no,
    min(time) - to_seconds(arg_min(uptime, time)) AS booted_at,
    min(time) AS first_heartbeat,
    max(time) AS last_heartbeat,
    count(*) AS heartbeat_count,
    max(uptime) AS max_uptime,
    min(min_heap) FILTER (min_heap > 0) AS lowest_heap
FROM {{heartbeats_by_session}}
GROUP BY ALL
