-- The timestamp string of each routed message, unless it is a reading from an unset clock.
SELECT
    seq,
    kind,
    CASE WHEN json_type(doc, 'timestamp') = 'VARCHAR' AND NOT unset THEN sent END AS device_clock,
    unset AS clock_repaired
FROM (
    SELECT
        *,
        doc ->> 'timestamp' AS sent,
        kind = 'data' AND sent IS NOT DISTINCT FROM '1970-01-01 01:00:02' AS unset
    FROM {{identified_messages}}
    WHERE reject_reason IS NULL
)
