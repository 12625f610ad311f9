"""Views, range scans, dashboards and exports."""
