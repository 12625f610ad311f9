-- The readings of a half-open range of time.
FROM sensor_data
WHERE time >= TIMESTAMPTZ '2024-01-26 09:30:00+00' AND time < TIMESTAMPTZ '2024-01-29 15:00:00+00'
