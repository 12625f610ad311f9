-- The buckets that lie wholly in the seven days before the snapshot.
FROM {{buckets_of_both_widths}}
WHERE bucket_start >= TIMESTAMPTZ '2024-01-23 18:10:00+00'
    AND bucket_end <= TIMESTAMPTZ '2024-01-30 18:10:00+00'
