-- The heartbeats after ingestion.
SELECT time, device_mac_addr, rssi, free_heap, uptime, min_heap, ntp_sync, reception_time
FROM {{ingest_stream}}
WHERE kind = 'heartbeat'
