"""Ingestion, storage and analysis of temperature and humidity telemetry on Apache Spark."""

__version__ = "0.1.0"
