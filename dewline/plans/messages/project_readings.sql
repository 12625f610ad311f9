-- The measures of each routed reading.
WITH readings AS (
    SELECT * FROM {{identified_messages}} WHERE reject_reason IS NULL AND kind = 'data'
),
measures AS (
    SELECT
        seq,
        name,
        doc ->> name AS text,
        CASE
            WHEN json_type(doc, name) = 'BOOLEAN' THEN (text = 'true')::DOUBLE
            WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(text AS DOUBLE)
        END AS number
    FROM (SELECT *, unnest(['temperature', 'humidity']) AS name FROM readings)
)
SELECT
    seq,
    device_mac_addr,
    t.number AS temperature,
    h.number AS humidity,
    CASE
        WHEN device_mac_addr = '' OR t.text IS NULL OR h.text IS NULL THEN 'missing_field'
        WHEN coalesce((doc -> 'timestamp')::VARCHAR, 'null')
            IN ('null', '""', '0', '0.0', 'false', '[]', '{}') THEN 'missing_field'
        WHEN t.number IS NULL OR h.number IS NULL THEN 'bad_number'
    END AS reject_reason
FROM readings
JOIN (FROM measures WHERE name = 'temperature') AS t USING (seq)
JOIN (FROM measures WHERE name = 'humidity') AS h USING (seq)
