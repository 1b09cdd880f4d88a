"""Structured Streaming jobs: exactly-once file ingest into Bronze and streaming validation."""
