-- Rows per table and day after the log is ingested into an empty store.
SELECT
    table_name,
    coalesce(time, received_at)::DATE AS day,
    count(*) AS row_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM {{ingest_restart}}
GROUP BY ALL
