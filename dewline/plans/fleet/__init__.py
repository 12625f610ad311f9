"""Device and site health monitoring."""
