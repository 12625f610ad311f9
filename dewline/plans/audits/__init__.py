"""Data quality and timeliness reports."""
