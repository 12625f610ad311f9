-- Every message with its typed values and the first check that it fails.
SELECT
    seq,
    m.received_at,
    m.kind,
    m.device_mac_addr,
    t.time,
    try_cast(r.temperature AS FLOAT) AS temperature,
    try_cast(r.humidity AS FLOAT) AS humidity,
    h.rssi,
    h.free_heap,
    h.uptime,
    h.min_heap,
    h.ntp_sync,
    CASE
        WHEN m.reject_reason IS NOT NULL THEN m.reject_reason
        WHEN r.reject_reason IS NOT NULL THEN r.reject_reason
        WHEN h.reject_reason = 'missing_field' THEN h.reject_reason
        WHEN m.device_mac_addr NOT IN (SELECT device_mac_addr FROM devices) THEN 'unknown_device'
        WHEN t.time IS NULL OR h.reject_reason IS NOT NULL THEN 'bad_column_value'
        WHEN greatest(abs(r.temperature), abs(r.humidity)) >= 2 ** 128 - 2 ** 103
            OR least(nullif(abs(r.temperature), 0), nullif(abs(r.humidity), 0)) <= 0.5 ** 150
            THEN 'bad_column_value'
    END AS reject_reason
FROM {{identified_messages}} AS m
LEFT JOIN {{project_readings}} AS r USING (seq)
LEFT JOIN {{project_heartbeats}} AS h USING (seq)
LEFT JOIN {{normalize_timestamps}} AS t USING (seq)
