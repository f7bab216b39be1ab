"""The staging model, marts and history tables."""
