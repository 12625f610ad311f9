-- Every message after the checks of topic, payload and sender identity.
SELECT
    seq,
    received_at,
    kind,
    device_mac_addr,
    doc,
    CASE
        WHEN topics.reject_reason IS NOT NULL THEN topics.reject_reason
        WHEN doc IS NULL THEN 'bad_payload'
        WHEN json_type(doc, '$.device_id') IS DISTINCT FROM 'VARCHAR' THEN 'device_mismatch'
        WHEN (doc ->> '$.device_id') != device_mac_addr THEN 'device_mismatch'
    END AS reject_reason
FROM sensor_messages
JOIN {{parse_topics}} AS topics USING (seq)
LEFT JOIN {{payload_objects}} USING (seq)
