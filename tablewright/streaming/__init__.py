"""Structured Streaming versions of the loads: append, upsert, snapshot and seed files."""
