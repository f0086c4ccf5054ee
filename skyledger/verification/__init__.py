"""Forecast verification against observations."""
