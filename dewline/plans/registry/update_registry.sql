-- Both registries after the last valid request for each site and device.
WITH renamed AS (
    SELECT DISTINCT ON (site_ref) site_ref, {'name': site_name, 'text': description} AS wanted
    FROM site_requests
    WHERE coalesce(length(site_name), 0) <= 255
    ORDER BY request_id DESC
),
moved AS (
    SELECT DISTINCT ON (device_mac_addr) device_mac_addr, {'site': site_ref} AS wanted
    FROM device_requests
    WHERE site_ref IS NULL OR site_ref IN (SELECT site_ref FROM sites)
    ORDER BY request_id DESC
),
updated AS (
    SELECT
        wanted IS NOT NULL AND (
            wanted.name IS DISTINCT FROM site_name OR wanted.text IS DISTINCT FROM description
        ) AS changed,
        'sites' AS table_name,
        id,
        NULL::VARCHAR AS device_mac_addr,
        site_ref,
        if(changed, wanted.name, site_name) AS site_name,
        if(changed, wanted.text, description) AS description,
        created_at,
        updated_at
    FROM sites LEFT JOIN renamed USING (site_ref)
    UNION ALL
    SELECT
        wanted IS NOT NULL AND wanted.site IS DISTINCT FROM site_ref AS changed,
        'devices', id, device_mac_addr, if(changed, wanted.site, site_ref), NULL, NULL,
        created_at, updated_at
    FROM devices LEFT JOIN moved USING (device_mac_addr)
)
SELECT * EXCLUDE (changed)
    REPLACE (if(changed, TIMESTAMPTZ '2024-01-31 06:10:00+00', updated_at) AS updated_at)
FROM updated
