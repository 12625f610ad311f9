"""Site and device registration, and referential integrity checks."""
