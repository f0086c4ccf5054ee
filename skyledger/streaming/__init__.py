"""Structured Streaming jobs that update warehouse tables as files arrive."""
