-- The sender and kind named by each well-formed topic.
SELECT
    seq,
    CASE WHEN well_formed THEN split_part(topic, '/', 3) END AS device_mac_addr,
    CASE WHEN well_formed THEN split_part(topic, '/', 4) END AS kind,
    CASE
        WHEN NOT well_formed THEN 'bad_topic'
        WHEN kind NOT IN ('data', 'heartbeat') THEN 'unsupported_type'
    END AS reject_reason
FROM (
    SELECT *, regexp_full_match(topic, 'telemetry/sensor/[^/]*/[^/]*') AS well_formed
    FROM sensor_messages
)
