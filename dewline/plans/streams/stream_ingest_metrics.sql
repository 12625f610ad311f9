-- Messages and bytes per five minutes and outcome.
SELECT
    time_bucket(INTERVAL 5 MINUTES, log.received_at) AS window_start,
    coalesce(reject_reason, 'accepted') AS outcome,
    count(*) AS message_count,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM sensor_messages AS log
JOIN {{checked_messages}} USING (seq)
GROUP BY ALL
