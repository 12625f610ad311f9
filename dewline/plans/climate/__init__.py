"""Analyses of temperature and humidity."""
