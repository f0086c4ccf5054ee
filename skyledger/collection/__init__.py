"""The hourly job that orchestrates ingestion and maintenance, on schedule or as a backfill after downtime."""
