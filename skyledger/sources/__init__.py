"""Data sources and sinks: datasets, landing folders, the warehouse and databases."""
