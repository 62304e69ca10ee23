"""Structured Streaming ingest of landing feeds into the lake."""
