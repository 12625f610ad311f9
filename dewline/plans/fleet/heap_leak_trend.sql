-- The slope of free memory in each long enough session of the heartbeats that report it.
WITH with_heap AS (FROM device_heartbeats WHERE free_heap > 0)
SELECT
    device_mac_addr,
    min(time) AS first_heartbeat,
    count(*) AS heartbeat_count,
    regr_slope(free_heap, uptime / 3600) AS bytes_per_hour,
    arg_max(free_heap, time) AS last_free_heap,
    CASE WHEN bytes_per_hour < -1000 THEN last_free_heap / -bytes_per_hour END AS hours_left
FROM (WITH device_heartbeats AS (FROM with_heap) FROM {{heartbeats_by_session}})
GROUP BY device_mac_addr, session_no
HAVING count(*) >= 12 AND max(uptime) - min(uptime) >= 3600
