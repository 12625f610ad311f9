-- Landing and reading the log changes nothing.
SELECT seq, received_at, topic, hex(payload) AS payload_hex
FROM sensor_messages
