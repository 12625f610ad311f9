-- The delay from a row's time to its reception, per kind and day of reception.
WITH lags AS (
    SELECT
        kind,
        reception_time::DATE AS day,
        (epoch_us(reception_time) - epoch_us(time)) / 1e6 AS lag
    FROM (
        SELECT 'data' AS kind, time, reception_time FROM sensor_data
        UNION ALL
        SELECT 'heartbeat', time, reception_time FROM device_heartbeats
    )
    WHERE reception_time IS NOT NULL
)
SELECT
    kind,
    day,
    count(*) AS row_count,
    list(lag ORDER BY lag)[ceil(50 * row_count / 100)::BIGINT] AS p50_lag_seconds,
    list(lag ORDER BY lag)[ceil(99 * row_count / 100)::BIGINT] AS p99_lag_seconds,
    count(*) FILTER (lag < 0) AS ahead_count,
    count(*) FILTER (lag > 300) AS over_5_minutes,
    count(*) FILTER (lag > 604800) AS over_7_days
FROM lags
GROUP BY kind, day
