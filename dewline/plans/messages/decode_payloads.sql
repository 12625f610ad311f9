-- Whether each payload is a JSON object, and its number of top-level keys.
SELECT
    seq,
    len(json_keys(doc))::INTEGER AS field_count,
    CASE WHEN doc IS NULL THEN 'bad_payload' END AS reject_reason
FROM sensor_messages
LEFT JOIN {{payload_objects}} USING (seq)
