"""Structured Streaming forms: stateful processors, upsert tables, late-data routing and stream jobs."""
