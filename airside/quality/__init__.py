"""Data quality tests for the models and health checks for the feed."""
