"""Ingest raw provider responses, settings files and legacy exports into the weather tables."""
