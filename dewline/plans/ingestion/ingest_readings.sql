-- The readings after ingestion.
SELECT time, device_mac_addr, temperature, humidity, reception_time
FROM {{ingest_stream}}
WHERE kind = 'data'
