-- Hourly means against the median of their site, where it has three or more.
WITH compared AS (
    SELECT *, mean - median(mean) OVER peers AS deviation
    FROM {{hourly_means_at_sites}}
    WINDOW peers AS (PARTITION BY site_ref, bucket_start)
    QUALIFY count(*) OVER peers >= 3
)
SELECT
    device_mac_addr,
    bucket_start::DATE AS day,
    site_ref,
    count(*) AS hours_compared,
    avg(deviation) AS mean_deviation,
    max(abs(deviation)) AS max_abs_deviation
FROM compared
GROUP BY ALL
