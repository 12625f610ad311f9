-- Usable heartbeats, numbered by the reboots before them.
SELECT
    *,
    1 + (sum(if(rebooted, 1, 0)) OVER (PARTITION BY device_mac_addr ORDER BY time))::BIGINT
        AS session_no
FROM (
    SELECT *, uptime < lag(uptime) OVER (PARTITION BY device_mac_addr ORDER BY time) AS rebooted
    FROM device_heartbeats
    WHERE uptime > 0 AND year(time) BETWEEN 2000 AND 2029
)
