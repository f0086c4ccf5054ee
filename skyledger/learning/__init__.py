"""Lightweight statistical models trained on historical forecasts and observations."""
