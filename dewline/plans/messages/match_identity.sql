-- Messages whose payload does not name the sender of their topic.
SELECT seq, device_mac_addr, doc ->> '$.device_id' AS device_id
FROM {{identified_messages}}
WHERE reject_reason = 'device_mismatch'
