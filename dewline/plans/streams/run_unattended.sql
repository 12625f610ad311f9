-- The store at three instants. A bucket that any refresh so far has covered comes from the
-- ingested readings, and the others from the snapshot.
WITH instants (as_of) AS (
    VALUES (TIMESTAMPTZ '2024-01-31 06:10:00+00'), (TIMESTAMPTZ '2024-01-31 07:00:00+00'),
        (TIMESTAMPTZ '2024-07-29 12:00:00+00')
),
ingested AS MATERIALIZED {{ingest_stream}},
refreshed AS (
    SELECT DISTINCT now.as_of, buckets.*
    FROM (
        WITH sensor_data AS (FROM ingested WHERE kind = 'data') FROM {{buckets_of_both_widths}}
    ) AS buckets
    JOIN instants AS run ON bucket_start >= run.as_of - INTERVAL 7 DAYS AND bucket_end <= run.as_of
    JOIN instants AS now ON run.as_of <= now.as_of
),
buckets AS (
    FROM refreshed
    UNION ALL
    FROM (FROM instants, {{buckets_of_both_widths}})
    ANTI JOIN refreshed USING (as_of, width_minutes, device_mac_addr, bucket_start)
    WHERE bucket_end <= TIMESTAMPTZ '2024-01-30 18:10:00+00'
),
stored AS (
    SELECT
        as_of, if(kind = 'data', 'sensor_data', 'device_heartbeats') AS table_name,
        device_mac_addr, time, NULL::BIGINT AS measurement_count, temperature
    FROM instants, ingested
    WHERE time >= date_trunc('day', as_of - to_months(if(kind = 'data', 12, 6)))
    UNION ALL
    SELECT
        as_of, if(width_minutes = 60, 'sensor_data_hourly', 'sensor_data_semi_hourly'),
        device_mac_addr, bucket_start, measurement_count, max_temperature
    FROM buckets
)
SELECT
    as_of,
    table_name,
    device_mac_addr,
    time::DATE AS day,
    count(*) AS row_count,
    max(time) AS last_time,
    sum(measurement_count)::BIGINT AS measurement_count,
    max(temperature) AS max_temperature
FROM stored
GROUP BY ALL
