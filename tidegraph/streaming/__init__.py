"""Structured Streaming forms: running queries to completion, ingest into tables,
publishing, and keyed state with timers."""
