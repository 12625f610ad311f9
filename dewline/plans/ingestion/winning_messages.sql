-- The last accepted message of each kind, device and time.
SELECT * EXCLUDE (received_at, reject_reason), received_at AS reception_time
FROM {{checked_messages}}
WHERE reject_reason IS NULL
QUALIFY seq = max(seq) OVER (PARTITION BY kind, device_mac_addr, time)
