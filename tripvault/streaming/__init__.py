"""Structured Streaming forms of the layers and running aggregates."""
