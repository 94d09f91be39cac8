"""Structured Streaming ingest of the event topic into the raw and order tables."""
