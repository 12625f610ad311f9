-- Each decoded reading once, with the reason for which it is refused, if any.
SELECT DISTINCT
    *,
    CASE
        WHEN time IS NULL OR device_mac_addr IS NULL THEN 'missing_field'
        WHEN device_mac_addr NOT IN (SELECT device_mac_addr FROM devices) THEN 'unknown_device'
    END AS reject_reason
FROM reading_arrivals
