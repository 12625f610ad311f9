-- The device registry after the requests. The values of new ids are free, so ids are left out.
SELECT * EXCLUDE (id) FROM devices
UNION ALL
(
    SELECT DISTINCT ON (device_mac_addr)
        device_mac_addr, site_ref, TIMESTAMPTZ '2024-01-31 06:10:00+00' AS as_of, as_of
    FROM device_requests
    ANTI JOIN devices USING (device_mac_addr)
    WHERE length(device_mac_addr) <= 17
        AND (site_ref IS NULL OR site_ref IN (SELECT site_ref FROM {{registered_sites}}))
    ORDER BY request_id
)
