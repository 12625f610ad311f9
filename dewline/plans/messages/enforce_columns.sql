-- Messages that pass every check but the last.
SELECT seq, kind, device_mac_addr, time
FROM {{checked_messages}}
WHERE reject_reason = 'bad_column_value'
