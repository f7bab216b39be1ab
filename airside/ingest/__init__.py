"""Ingest feed responses into the bronze table: parse, flatten, assign keys, validate and upsert."""
