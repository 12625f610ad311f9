-- Each refused message with its reason.
SELECT seq, log.received_at, topic, reject_reason
FROM {{checked_messages}}
JOIN sensor_messages AS log USING (seq)
WHERE reject_reason IS NOT NULL
