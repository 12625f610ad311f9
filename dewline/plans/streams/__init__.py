"""Streaming jobs run against recorded feeds."""
