-- The UTC instant of each routed message.
WITH pieces AS (
    SELECT
        seq,
        kind,
        received_at,
        device_clock,
        regexp_extract(
            device_clock,
            '^(\d{4}-\d\d-\d\d|\d{8})'
            || '(?:[T ](\d\d:\d\d|\d{4}|(?:\d\d:\d\d:\d\d|\d{6})(?:\.\d+)?)'
            || '(?:Z|([+-])(\d\d(?::?\d\d)?))?)?$',
            ['date', 'clock', 'sign', 'shift']
        ) AS piece,
        rpad(replace(replace(piece['clock'], ':', ''), '.', ''), 12, '0') AS digits,
        rpad(replace(piece['shift'], ':', ''), 4, '0') AS shift
    FROM {{repair_unsynced_clock}}
    JOIN sensor_messages USING (seq)
),
parsed AS (
    SELECT
        *,
        CASE WHEN piece['date'][:4] != '0000' AND shift[:2] < '24' AND shift[3:] < '60' THEN
            try_strptime(replace(piece['date'], '-', '') || digits, '%Y%m%d%H%M%S%f')
                AT TIME ZONE 'UTC'
        END AS wall_clock,
        if(piece['sign'] = '-', -1, 1) * (shift[:2]::INTEGER * 60 + shift[3:]::INTEGER) AS east,
        CASE
            WHEN wall_clock IS NOT NULL THEN 'device'
            WHEN device_clock LIKE '%Z' OR device_clock LIKE '%+00:00'
                OR regexp_full_match(device_clock, '[^-+Z]*T[^-+Z]*') THEN 'unreadable'
            ELSE 'reception'
        END AS origin
    FROM pieces
)
SELECT
    seq,
    kind,
    if(origin = 'reception', received_at, wall_clock - to_minutes(greatest(east, 0))) AS time,
    origin,
    if(origin = 'reception', received_at, wall_clock - to_minutes(east)) AS time_with_offset
FROM parsed
