"""Airside: warehouse ETL and analytics for a flight-status feed, built on Apache Spark."""

__version__ = "0.1.0"
