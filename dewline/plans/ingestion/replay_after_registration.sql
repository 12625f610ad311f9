-- The messages of unknown devices, checked again with the extended registry in place of devices.
WITH extended AS {{registered_devices}},
rechecked AS (
    WITH devices AS (FROM extended)
    FROM {{checked_messages}}
)
SELECT
    seq,
    device_mac_addr,
    kind,
    coalesce(reject_reason, 'recovered') AS outcome,
    CASE WHEN reject_reason IS NULL THEN time END AS time
FROM rechecked
WHERE seq IN (SELECT seq FROM {{checked_messages}} WHERE reject_reason = 'unknown_device')
