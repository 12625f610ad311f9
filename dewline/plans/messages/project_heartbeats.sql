-- The metrics of each routed heartbeat. A value that its column cannot hold is null.
WITH heartbeats AS (
    SELECT *, lower(trim(doc ->> 'ntp_sync', E' \t\r\n')) AS word
    FROM {{identified_messages}}
    WHERE reject_reason IS NULL AND kind = 'heartbeat'
),
integers AS (
    SELECT
        seq,
        name,
        doc ->> name AS text,
        CASE
            WHEN text IS NULL THEN if(name = 'rssi', -999, 0)
            WHEN json_type(doc, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(text, '\s*[+-]?\d+\s*')
                THEN try_cast(round(try_cast(text AS DOUBLE)) AS INTEGER)
        END AS number
    FROM (SELECT *, unnest(['rssi', 'free_heap', 'uptime', 'min_heap']) AS name FROM heartbeats)
),
metrics AS (
    SELECT
        seq,
        max(number) FILTER (name = 'rssi') AS rssi,
        max(number) FILTER (name = 'free_heap') AS free_heap,
        max(number) FILTER (name = 'uptime') AS uptime,
        max(number) FILTER (name = 'min_heap') AS min_heap,
        count(number) < 4 AS has_bad_integer
    FROM integers
    GROUP BY seq
)
SELECT
    seq,
    device_mac_addr,
    rssi,
    free_heap,
    uptime,
    min_heap,
    CASE
        WHEN NOT json_exists(doc, 'ntp_sync') THEN false
        WHEN json_type(doc, 'ntp_sync') NOT IN ('BOOLEAN', 'VARCHAR') THEN NULL
        WHEN word IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
        WHEN word IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
    END AS ntp_sync,
    CASE
        WHEN device_mac_addr = '' THEN 'missing_field'
        WHEN has_bad_integer OR (word IS NOT NULL AND ntp_sync IS NULL) THEN 'bad_column_value'
    END AS reject_reason
FROM heartbeats
JOIN metrics USING (seq)
