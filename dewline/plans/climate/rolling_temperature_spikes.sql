-- Readings more than 5 degrees from the mean of at least three in the hour before.
SELECT
    *,
    count(*) OVER hour_before AS baseline_count,
    avg(temperature) OVER hour_before AS baseline_mean,
    temperature - baseline_mean AS deviation
FROM {{good_temperatures}}
WINDOW hour_before AS (
    PARTITION BY device_mac_addr
    ORDER BY epoch_us(time)
    RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_count >= 3 AND abs(deviation) > 5
