"""Idempotent sinks: a retried write overwrites only its own part of a table."""
