-- The site registry after the requests. The values of new ids are free, so ids are left out.
SELECT * EXCLUDE (id) FROM sites
UNION ALL
(
    SELECT DISTINCT ON (site_ref)
        site_ref, site_name, description, TIMESTAMPTZ '2024-01-31 06:10:00+00' AS as_of, as_of
    FROM site_requests
    ANTI JOIN sites USING (site_ref)
    WHERE length(site_ref) <= 50 AND coalesce(length(site_name), 0) <= 255
    ORDER BY request_id
)
