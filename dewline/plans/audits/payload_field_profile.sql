-- The top-level fields of the routed messages, by JSON type.
SELECT
    kind,
    entry.key AS field_name,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    count(*) AS message_count,
    count(DISTINCT device_mac_addr) AS device_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM {{identified_messages}} AS messages, json_each(messages.doc) AS entry
WHERE reject_reason IS NULL
GROUP BY ALL
