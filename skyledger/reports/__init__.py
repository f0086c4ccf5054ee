"""Reports on observed and forecast weather."""
