"""Data quality jobs that run against a directory of input tables."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wicketlake.models.from_raw import (
    ball_models,
    header_models,
    match_models,
    result_models,
    scoring_models,
)
from wicketlake.models.registry import Models
from wicketlake.quality import declared, revisions, rules, suite
from wicketlake.quality.expectations import (
    ColumnTest,
    Severity,
    failing_rows,
    violations,
)
from wicketlake.quality.freshness import Freshness
from wicketlake.storage.warehouse import Warehouse

# The input directory is a snapshot, so freshness uses a fixed timestamp, not the current time.
SNAPSHOT_FRESHNESS = Freshness(as_of=datetime(2025, 7, 2, tzinfo=UTC))


def source_freshness(
    spark: SparkSession, data_dir: str, freshness: Freshness = SNAPSHOT_FRESHNESS
) -> DataFrame:
    """Return the time since matches were last loaded and the resulting freshness status."""
    return freshness.check(match_models(spark, data_dir))


def dq_not_null(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[ColumnTest] = declared.REQUIRED_VALUES,
) -> DataFrame:
    """Return rows with a null in a required column."""
    failures = failing_rows(ball_models(spark, data_dir), tests)
    return failures.select("model", "column_name", "match_id")


def dq_unique(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[ColumnTest] = declared.UNIQUE_VALUES,
) -> DataFrame:
    """Return duplicate values in unique key columns."""
    failures = violations(header_models(spark, data_dir), tests)
    return failures.select("model", "column_name", "value", "occurrences")


def dq_accepted_values(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[ColumnTest] = declared.ACCEPTED_VALUES,
) -> DataFrame:
    """Return values outside their column's accepted set."""
    failures = violations(ball_models(spark, data_dir), tests)
    return failures.select("model", "column_name", "value", "occurrences")


def dq_relationships(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[ColumnTest] = declared.RELATIONSHIPS,
) -> DataFrame:
    """Return foreign keys and names missing from the referenced dimension.

    Distinct values are looked up first, so only potential orphans are counted per match.
    """
    reused_models = ("stg_matches", "stg_players", "int_player_match_performance")
    failures = violations(
        header_models(spark, data_dir).keeping(*reused_models), tests, screen=True
    )
    return failures.select("model", "column_name", "match_id", "value", "occurrences")


def dq_value_ranges(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[ColumnTest] = declared.VALUE_RANGES,
) -> DataFrame:
    """Return deliveries and performances with negative or out-of-range values."""
    failures = failing_rows(ball_models(spark, data_dir), tests)
    return failures.select(
        "model", "column_name", "match_id", "row_id", col("value").cast("double")
    )


def dq_team_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches that do not have two distinct teams."""
    return rules.team_values(result_models(spark, data_dir))


def dq_outcome_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with inconsistent result, winner, margin or toss fields."""
    return rules.outcome_integrity(result_models(spark, data_dir))


def dq_silent_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose content changed between loads."""
    return revisions.silent_revisions(match_models(spark, data_dir))


def dq_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inconsistencies between matches, teams, rosters and performances."""
    return rules.participation(ball_models(spark, data_dir))


def dq_performance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-match totals between the delivery and player performance fact tables."""
    models = scoring_models(spark, data_dir)
    return rules.reconcile_performances(
        models["fact_deliveries"], models["fact_player_performance"]
    )


def feed_document_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that differ between the live feed and the match documents."""
    return rules.find_feed_mismatches(match_models(spark, data_dir))


def match_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each match version, to explain restated metrics."""
    return revisions.build_revision_history(match_models(spark, data_dir))


def match_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each correction made to a match's winner and totals."""
    return revisions.find_restatements(match_models(spark, data_dir))


def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    freshness: Freshness = SNAPSHOT_FRESHNESS,
    severities: Mapping[str, Severity] | None = None,
    raise_on_errors: bool = False,
    into: Warehouse | None = None,
) -> DataFrame:
    """Run the refresh tests and report each test's status and whether the quality gate passed."""
    tests = suite.refresh_tests(freshness, severities)
    models = _materialize_models(spark, data_dir)
    quality_gate = suite.run_tests(into or Warehouse.temporary(spark), models, tests)
    return quality_gate.require() if raise_on_errors else quality_gate.report


def declared_column_tests(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[ColumnTest] = declared.COLUMN_TESTS,
    into: Warehouse | None = None,
) -> DataFrame:
    """Return the result of every column test on the staging, intermediate and mart models."""
    models = _materialize_models(spark, data_dir)
    return suite.run_column_tests(
        into or Warehouse.temporary(spark), models, tests
    ).report


def _materialize_models(spark: SparkSession, data_dir: str) -> Models:
    """Materialize shared models so that jobs with repeated reads parse the payloads only once."""
    return match_models(spark, data_dir).keeping(
        "stg_match_headers",
        "stg_matches",
        "stg_rosters",
        "stg_players",
        "stg_teams",
        "stg_deliveries",
        "int_player_match_performance",
    )
