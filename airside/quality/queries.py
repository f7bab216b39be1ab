"""Entry points that run the data quality tests and feed checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airside.models import marts
from airside.models.staging import stg_flights
from airside.quality import feed_health, model_tests, report_checks
from airside.sources.inputs import InputTables
from airside.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass/fail results for the five data tests on the staging model."""
    staging_df = stg_flights(InputTables(spark, data_dir).bronze)
    return model_tests.run_staging_tests(Warehouse.trial(spark), staging_df)


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows that fail each not-null test."""
    return model_tests.find_not_null_failures(InputTables(spark, data_dir).bronze)


def repeated_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight ids with multiple bronze rows, which staging must deduplicate."""
    return model_tests.find_duplicate_flight_ids(InputTables(spark, data_dir).bronze)


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's foreign keys against the dimensions and the region lookup."""
    inputs = InputTables(spark, data_dir)
    return model_tests.check_fact_relationships(
        *marts.star(stg_flights(inputs.bronze)), inputs.regions
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed column completeness per airline to show which fields reporting can rely on."""
    return feed_health.column_completeness(InputTables(spark, data_dir).reports)


def feed_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a key field's null rate is more than twice that of the previous seven days."""
    return feed_health.null_rate_alerts(InputTables(spark, data_dir).reports)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored flights per airline that have not been refreshed for over a day."""
    return feed_health.source_freshness(InputTables(spark, data_dir).bronze)


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which hourly polls were missed or every poll failed."""
    return feed_health.poll_gaps(InputTables(spark, data_dir).responses)


def stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order reports whose update timestamp is older than one already received."""
    return report_checks.stale_reports(InputTables(spark, data_dir).reports)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions to expose invalid ones, such as landed to scheduled."""
    return report_checks.status_transitions(InputTables(spark, data_dir).reports)


def reported_delay_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported delays with delays computed from the feed's timestamps, per airline."""
    return report_checks.reported_delay_mismatch(InputTables(spark, data_dir).reports)


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the feed's arrival estimates by airline and hours before landing."""
    return report_checks.estimate_accuracy(InputTables(spark, data_dir).reports)
