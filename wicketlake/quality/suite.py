"""Run data tests, write their failures to the audit layer, and evaluate the quality gate."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wicketlake.gate import Gate
from wicketlake.models.registry import Models
from wicketlake.operators.combine import union_by_name
from wicketlake.parallel import JobPool
from wicketlake.quality import declared, revisions, rules
from wicketlake.quality.expectations import (
    ColumnTest,
    Severity,
    describe_tests,
    failing_rows,
    violations,
)
from wicketlake.quality.freshness import Freshness
from wicketlake.storage.warehouse import Layer, Warehouse


@dataclass(frozen=True)
class DataTest:
    """A data quality test whose ``find`` callable returns the failing rows.

    If ``severity`` is None, it is taken from the ``status`` column of those rows.
    """

    name: str
    find: Callable[[Models], DataFrame]
    severity: Severity | None = Severity.ERROR


def refresh_tests(
    freshness: Freshness, severities: Mapping[str, Severity] | None = None
) -> list[DataTest]:
    """Build the tests that validate a refresh. ``severities`` overrides severity by test name."""
    screened_violations = partial(violations, screen=True)
    find_silent_revisions = partial(revisions.silent_revisions, by_headers=True)
    tests = [
        DataTest("source_freshness", freshness.failures, severity=None),
        DataTest("dq_not_null", partial(failing_rows, tests=declared.REQUIRED_VALUES)),
        DataTest(
            "dq_unique", partial(screened_violations, tests=declared.UNIQUE_VALUES)
        ),
        DataTest(
            "dq_accepted_values", partial(violations, tests=declared.ACCEPTED_VALUES)
        ),
        DataTest(
            "dq_relationships",
            partial(screened_violations, tests=declared.RELATIONSHIPS),
        ),
        DataTest("dq_value_ranges", partial(failing_rows, tests=declared.VALUE_RANGES)),
        DataTest("dq_team_values", rules.team_values),
        DataTest("dq_outcome_integrity", rules.outcome_integrity),
        DataTest("dq_silent_revisions", find_silent_revisions, Severity.WARN),
        DataTest("dq_participation", rules.participation),
        DataTest("dq_performance_reconciliation", rules.unreconciled_performances),
    ]
    severities = severities or {}
    if unknown := sorted(set(severities) - {test.name for test in tests}):
        raise ValueError(f"There are no tests called {unknown}")
    return [
        replace(test, severity=severities.get(test.name, test.severity))
        for test in tests
    ]


def run_tests(warehouse: Warehouse, models: Models, tests: Sequence[DataTest]) -> Gate:
    """Run all tests concurrently, overwriting each test's audit table with its failing rows.

    If a test raises, the others still finish and write their results before the error propagates.
    """

    def run_test(test: DataTest) -> DataFrame:
        failures = warehouse.replace(
            Layer.AUDIT,
            test.name,
            test.find(models),
            "Rows that failed in the last run.",
        )
        severity = lit(test.severity.value) if test.severity else F.min("status")
        return failures.agg(
            lit(test.name).alias("test_name"),
            count("*").alias("failures"),
            when(count("*") == 0, "pass").otherwise(severity).alias("status"),
        )

    with JobPool(warehouse.spark, len(tests)) as pool:
        futures = [pool.submit(run_test, test) for test in tests]
    results = union_by_name(future.result() for future in futures)
    stored_results = warehouse.replace(
        Layer.AUDIT,
        "test_results",
        results,
        "The verdict of each data test in the last run.",
    )
    gate = Gate.over(
        "data tests", stored_results, col("status") == Severity.ERROR.value
    )
    return replace(
        gate, report=stored_results.withColumn("gate_passed", lit(gate.passed))
    )


def run_column_tests(
    warehouse: Warehouse,
    models: Models,
    tests: Sequence[ColumnTest] = declared.COLUMN_TESTS,
) -> Gate:
    """Run the column tests and write their failures and per-test results to the audit layer."""
    failures = warehouse.replace(
        Layer.AUDIT,
        "column_test_failures",
        violations(models, tests, screen=True),
        "What each column test found in the last run; select by test_name.",
    )
    failure_counts = failures.groupBy("test").agg(
        count("*").alias("failures"), F.sum("occurrences").alias("failing_rows")
    )
    results = (
        describe_tests(warehouse.spark, tests)
        .join(failure_counts, "test", "left")
        .fillna(0)
        .withColumn(
            "status", when(col("failures") == 0, "pass").otherwise(col("severity"))
        )
        .drop("test", "parent")
    )
    stored_results = warehouse.replace(
        Layer.AUDIT, "column_test_results", results, "The verdict of each column test."
    )
    return Gate.over(
        "column tests", stored_results, col("status") == Severity.ERROR.value
    )
