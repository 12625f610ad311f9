"""Predefined queries over a fleet data extract; see :mod:`dewline.plans.extract`.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write use a new store
in scratch space and return the data read back from it, so the extract is never modified.

The SQL files alongside the queries are independent reference implementations for DuckDB.
"""
