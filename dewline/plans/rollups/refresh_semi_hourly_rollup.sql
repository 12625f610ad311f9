-- A bucket holds what had been received by the last refresh whose window covered it.
WITH versions AS (
    SELECT * FROM sensor_data
    UNION ALL BY NAME
    SELECT * FROM reading_arrivals SEMI JOIN devices USING (device_mac_addr) WHERE time IS NOT NULL
),
covered AS (
    SELECT
        *,
        time_bucket(INTERVAL 30 MINUTES, time) AS opens,
        opens + INTERVAL 30 MINUTES AS closes,
        list_max([
            as_of
            FOR as_of IN [
                TIMESTAMPTZ '2024-01-30 22:10:00+00',
                TIMESTAMPTZ '2024-01-31 02:10:00+00',
                TIMESTAMPTZ '2024-01-31 06:10:00+00'
            ]
            IF opens >= as_of - INTERVAL 7 DAYS AND closes <= as_of
        ]) AS last_refresh
    FROM versions
),
seen AS (
    SELECT DISTINCT ON (device_mac_addr, time) *
    FROM covered
    WHERE CASE
        WHEN seq IS NOT NULL THEN reception_time < last_refresh
        ELSE last_refresh IS NOT NULL OR closes <= TIMESTAMPTZ '2024-01-30 18:10:00+00'
    END
    ORDER BY seq DESC NULLS LAST
)
FROM (WITH sensor_data AS (FROM seen) FROM {{sensor_data_semi_hourly}})
