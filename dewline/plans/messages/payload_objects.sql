-- Each payload that is one standard JSON object. DuckDB also takes NaN, Infinity and trailing
-- commas, so those are looked for outside the strings.
SELECT seq, text::JSON AS doc
FROM (SELECT seq, try(decode(payload)) AS text FROM sensor_messages)
WHERE json_valid(text)
    AND regexp_matches(text, '^\s*\{')
    AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    )
