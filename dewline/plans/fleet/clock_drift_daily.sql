-- Median clock offsets per device and day of reception, each against the day before.
WITH daily AS (
    SELECT
        device_mac_addr,
        reception_time::DATE AS day,
        count(*) AS heartbeat_count,
        count(*) FILTER (NOT ntp_sync) AS unsynced_count,
        median((epoch_us(time) - epoch_us(reception_time))::DOUBLE) AS median_offset_us
    FROM device_heartbeats
    WHERE reception_time IS NOT NULL
    GROUP BY ALL
)
SELECT daily.*, daily.median_offset_us - earlier.median_offset_us AS drift_us
FROM daily
LEFT JOIN daily AS earlier
    ON earlier.device_mac_addr = daily.device_mac_addr AND earlier.day = daily.day - 1
