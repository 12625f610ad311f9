-- The kind and sender of each routed message, and the reason for each other one.
SELECT
    seq,
    CASE WHEN reject_reason IS NULL THEN kind END AS kind,
    CASE WHEN reject_reason IS NULL THEN device_mac_addr END AS device_mac_addr,
    reject_reason
FROM {{identified_messages}}
