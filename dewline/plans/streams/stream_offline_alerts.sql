-- Signs of life that no other follows within 30 minutes, once those have passed.
WITH signs AS (
    SELECT DISTINCT device_mac_addr, reception_time AS last_heard
    FROM heartbeat_arrivals
    SEMI JOIN devices USING (device_mac_addr)
    WHERE reception_time <= TIMESTAMPTZ '2024-01-31 06:10:00+00'
)
SELECT
    *,
    last_heard + INTERVAL 30 MINUTES AS offline_at,
    lead(last_heard) OVER (PARTITION BY device_mac_addr ORDER BY last_heard) AS recovered_at
FROM signs
QUALIFY offline_at <= TIMESTAMPTZ '2024-01-31 06:10:00+00'
    AND (recovered_at IS NULL OR recovered_at > offline_at)
