"""Queries that run data quality rules and quality gates, per batch and over full tables."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.fine_enrichment import run_extract_quality_gate
from hazeline.operators import gate
from hazeline.operators.batches import fine_extract
from hazeline.operators.enrichment import fetch_extract_weather, merge_weather
from hazeline.operators.keying import expand_facts
from hazeline.operators.messages import ENRICHED_BATCH, read_batches
from hazeline.operators.rules import check_batches, rule_results
from hazeline.operators.suites import BATCH_SUITES
from hazeline.plans.inputs import archive, load_keyed_observations, create_store
from hazeline.runtime.scratch import materialize
from hazeline.schemas import STAR_TABLES
from hazeline.sources.tables import read_table, read_tables


def quality_suite_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 12 date rules on each enriched batch."""
    return _run_suite(spark, data_dir, "dim_date")


def quality_suite_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 14 site rules on each enriched batch."""
    return _run_suite(spark, data_dir, "dim_site")


def quality_suite_wavelength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 8 wavelength rules on each enriched batch."""
    return _run_suite(spark, data_dir, "dim_wavelength")


def quality_suite_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 18 weather rules on each enriched batch's new weather rows."""
    return _run_suite(spark, data_dir, "dim_weather")


def quality_suite_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 12 fact rules on each enriched batch."""
    return _run_suite(spark, data_dir, "fact")


def batch_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched batch's five pass ratios, their mean, and whether the quality gate approves the batch."""
    return (
        _load_scored_batches(spark, data_dir)
        .select(*gate.VERDICT_COLUMNS)
        .withColumnRenamed("batch_id", "message_no")
    )


def quality_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches that fail each rule, and how many of those batches are rejected."""
    return gate.summarize_rule_failures(_load_scored_batches(spark, data_dir))


def extract_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30 extract rules on all weather-enriched fine-particle rows, and report whether the extract is approved."""
    extract = read_table(spark, data_dir, "fine_rows")
    weather = materialize(fetch_extract_weather(extract, archive(spark, data_dir)))
    return gate.validate_extract(merge_weather(extract, weather))


def observations_extract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30 extract rules on the observation file's fine-particle extract, loading its weather only if approved."""
    extract = fine_extract(expand_facts(load_keyed_observations(spark, data_dir)))
    return run_extract_quality_gate(
        extract,
        create_store(spark, "staging"),
        create_store(spark, "warehouse"),
        archive(spark, data_dir),
    )


def warehouse_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 64 batch rules on the full warehouse tables."""
    return gate.audit_star(read_tables(spark, data_dir, *STAR_TABLES))


def _run_suite(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    batches = read_batches(
        read_table(spark, data_dir, "enriched_messages"), ENRICHED_BATCH, [table]
    )
    results = rule_results(
        check_batches(batches, {table: BATCH_SUITES[table]}), [table]
    )
    return results.drop("table_name").withColumnRenamed("batch_id", "message_no")


def _load_scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.score_batches(
        read_batches(read_table(spark, data_dir, "enriched_messages"), ENRICHED_BATCH)
    )
