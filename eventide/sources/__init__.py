"""Typed readers: the workload tables (batch and stream), text lines and topic records."""
