"""Data sources and sinks: the feed, input tables, the warehouse and scratch space."""
