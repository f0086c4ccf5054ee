"""Column expressions for timestamps, text, measures, wind and coordinates."""
