"""Incremental jobs: streaming telemetry ingest and daily health, and key-based mart upserts."""
