"""Structured Streaming jobs that keep the staging reports current and ingest
CSV deliveries as they arrive, exactly once across restarts."""
