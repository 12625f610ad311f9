"""Expressions for device health status and heartbeat metrics."""

from datetime import timedelta

from dewline.functions.clock import to_micros, micros_between

# Time since the last heartbeat at which a device's status becomes warning or offline.
WARNING_AFTER = timedelta(minutes=5)
OFFLINE_AFTER = timedelta(minutes=30)

# Sentinel values stored for metrics missing from a heartbeat.
METRIC_DEFAULTS = {"rssi": -999, "free_heap": 0, "uptime": 0, "min_heap": 0}


def health_status(last_heartbeat: str, now: str) -> str:
    """Classify heartbeat age as ``online``, ``warning`` or ``offline``; null if no heartbeat."""
    age = micros_between(last_heartbeat, now)
    return f"""CASE
        WHEN {age} < {to_micros(WARNING_AFTER)} THEN 'online'
        WHEN {age} < {to_micros(OFFLINE_AFTER)} THEN 'warning'
        WHEN {last_heartbeat} IS NOT NULL THEN 'offline'
    END"""


def null_if_default(metric: str) -> str:
    """Replace a metric's missing-value sentinel with null."""
    return f"nullif({metric}, {METRIC_DEFAULTS[metric]})"
