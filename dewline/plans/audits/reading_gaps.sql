-- Intervals longer than five minutes and than three times the device's lower median.
WITH intervals AS (
    SELECT
        device_mac_addr,
        time AS gap_start,
        lead(time) OVER (PARTITION BY device_mac_addr ORDER BY time) AS gap_end,
        epoch_us(gap_end) - epoch_us(time) AS length
    FROM sensor_data
    WHERE year(time) BETWEEN 2000 AND 2029
)
SELECT
    device_mac_addr, gap_start, gap_end, length / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM intervals
JOIN (
    SELECT device_mac_addr, quantile_disc(length, 0.5) AS usual FROM intervals GROUP BY ALL
) USING (device_mac_addr)
WHERE length > greatest(3 * usual, 300000000)
