"""Data sources and sinks: message logs, stored tables and scratch space."""
