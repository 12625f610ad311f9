"""Rollup creation, refresh and data retention."""
