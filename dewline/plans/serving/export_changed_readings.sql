-- Each reading goes with the first run whose limit is after its reception.
SELECT
    sensor_data.*,
    site_ref,
    CASE
        WHEN reception_time IS NULL OR reception_time < TIMESTAMPTZ '2024-01-29 00:00:00+00' THEN 1
        WHEN reception_time < TIMESTAMPTZ '2024-01-30 00:00:00+00' THEN 2
        WHEN reception_time < TIMESTAMPTZ '2024-01-31 00:00:00+00' THEN 3
    END AS export_run
FROM sensor_data
LEFT JOIN devices USING (device_mac_addr)
WHERE export_run IS NOT NULL
