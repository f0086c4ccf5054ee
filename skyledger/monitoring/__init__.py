"""Checks on providers, payloads, gauges, sensors and stored values."""
