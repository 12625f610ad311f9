"""Validation and decoding of raw messages."""
