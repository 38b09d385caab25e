"""Check that each data quality test passes on valid data and flags deliberately corrupted rows."""

import random

import pytest
from pyspark.sql.functions import col, when

from tests.builders import ball, day, innings, match, make_models, raw, write_tables
from tests.comparing import assert_same_rows, run_reference_sql
from wicketlake.gate import QualityGateError
from wicketlake.models.registry import MODELS, Models
from wicketlake.quality import declared, queries, revisions, rules, sql, suite
from wicketlake.quality.expectations import (
    AcceptedValues,
    NotNull,
    Relationship,
    Satisfies,
    Severity,
    Unique,
    violations,
)
from wicketlake.quality.freshness import Freshness
from wicketlake.storage.warehouse import Layer


@pytest.fixture(scope="module")
def sound(spark):
    document = match(innings(ball(4), ball(1)))
    return make_models(spark, document, document).keeping(
        "stg_match_headers", "stg_deliveries"
    )


def corrupt_column(models: Models, model: str, column: str, value) -> Models:
    """Return a copy of the models with `column` of `model` set to `value` for match m1."""
    corrupted = when(col("match_id") == "m1", value).otherwise(col(column))
    model_dfs = {name: models[name] for name in MODELS}
    return Models(
        models.__getitem__,
        model_dfs | {model: models[model].withColumn(column, corrupted)},
    )


@pytest.mark.parametrize(
    ("test", "value", "expected"),
    [
        (NotNull("stg_matches", "season"), None, [("m1", None, None, 1)]),
        (NotNull("stg_matches", "season"), "", []),
        (Unique("stg_matches", "match_id"), "m0", [(None, None, "m0", 2)]),
        (Unique("stg_deliveries", "delivery_id"), None, []),
        (
            AcceptedValues("stg_matches", "toss_decision", ("bat",)),
            "x",
            [(None, None, "x", 1)],
        ),
        (AcceptedValues("stg_matches", "toss_decision", ("bat",)), None, []),
        (
            Satisfies("fact_deliveries", "total_runs", ">= batter_runs"),
            2,
            [("m1", "m1-0-0-0", "2", 1)],
        ),
        (
            Relationship("fact_deliveries", "match_key", "dim_match", "match_key"),
            "lost",
            [("m1", None, "lost", 2)],
        ),
        (Relationship("fact_matches", "winner_key", "dim_team", "team_key"), None, []),
    ],
)
def test_column_test_reports_expected_violations(sound, test, value, expected):
    violations_df = violations(
        corrupt_column(sound, test.model, test.column, value), [test]
    )

    assert_same_rows(
        violations_df.select("match_id", "row_id", "value", "occurrences"), expected
    )


@pytest.mark.parametrize(
    ("rule", "model", "column", "value"),
    [
        (rules.team_values, "stg_matches", "team_2", "Owls"),
        (rules.team_values, "stg_matches", "team_1", None),
        (rules.outcome_integrity, "int_match_results", "winner", None),
        (rules.outcome_integrity, "int_match_results", "winner", "Hares"),
        (rules.outcome_integrity, "int_match_results", "eliminator", "Hares"),
        (rules.outcome_integrity, "int_match_results", "toss_winner", ""),
        (rules.outcome_integrity, "int_match_results", "win_by_runs", None),
        (rules.outcome_integrity, "int_match_results", "win_by_wickets", 2),
        (rules.outcome_integrity, "int_match_results", "result_type", "tie"),
        (rules.participation, "bridge_match_team", "is_win", 1),
        (rules.participation, "bridge_match_team", "match_id", "gone"),
        (rules.participation, "bridge_player_match_team", "team_name", "Hares"),
        (rules.participation, "fact_player_performance", "player_name", "Stranger"),
        *(
            (rules.unreconciled_performances, "fact_player_performance", metric, 77)
            for metric in declared.PERFORMANCE_COUNTS
        ),
        (rules.unreconciled_performances, "fact_deliveries", "is_super_over", True),
    ],
)
def test_rule_flags_only_the_corrupted_match(sound, rule, model, column, value):
    violations_df = rule(corrupt_column(sound, model, column, value))

    assert {row.match_id for row in violations_df.collect()} == {"m1"}


@pytest.mark.parametrize(
    ("days", "status"),
    [(-1, "pass"), (1, "pass"), (1.5, "warn"), (3, "warn"), (3.5, "error")],
)
def test_freshness_thresholds(sound, days, status):
    freshness_df = Freshness(as_of=day(days)).check(sound)

    assert_same_rows(freshness_df, [("raw_matches", day(0), 24.0 * days, status)])


def test_restatements_report_changes_per_correction(spark):
    original = match(innings(ball(4), ball(1)))
    overturned = match(
        innings(ball(wickets=[{"kind": "lbw"}])), outcome={"winner": "Foxes"}
    )
    versions = [original, original, overturned, match(revision=2), original]
    raw_rows = [
        raw("m", document, load_day) for load_day, document in enumerate(versions)
    ]

    restatements_df = revisions.find_restatements(
        make_models(spark, original, raw_matches=raw_rows)
    )

    assert_same_rows(
        restatements_df,
        [
            ("m", day(2), True, "Owls", "Foxes", -5, 1, -1),
            ("m", day(3), False, "Foxes", "Owls", 0, -1, -1),
        ],
    )


def test_revision_history_handles_skewed_record_id(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)

    def make_raw_row(index: int) -> dict:
        document = match(
            revision=index // 500 + (index % 7 > 0), venue=rng.choice("ABCDEF")
        )
        return raw(
            rng.choice("0000012"), document, index // 2, file_hash=str(rng.random())
        )

    data_dir = write_tables(
        tmp_path, raw_matches=[make_raw_row(index) for index in range(4000)]
    )

    assert_same_rows(
        queries.match_revision_history(spark, data_dir),
        run_reference_sql(data_dir, sql.MATCH_REVISION_HISTORY),
    )


def test_quality_gate_passes_on_warnings_and_fails_on_errors(warehouse, sound):
    corrupted_models = corrupt_column(sound, "stg_matches", "team_2", "Owls")
    stale_policy = Freshness(as_of=day(2))

    strict_result = suite.run_tests(
        warehouse, corrupted_models, suite.refresh_tests(stale_policy)
    )
    assert_same_rows(
        strict_result.report.filter("failures > 0"),
        [("source_freshness", 1, "warn", False), ("dq_team_values", 1, "error", False)],
    )
    assert_same_rows(
        warehouse.read(Layer.AUDIT, "dq_team_values"), [("m1", "Owls", "Owls")]
    )
    with pytest.raises(QualityGateError):
        strict_result.require()

    lenient_tests = suite.refresh_tests(
        Freshness(as_of=day(0)), {"dq_team_values": Severity.WARN}
    )
    assert (
        suite.run_tests(warehouse, corrupted_models, lenient_tests).require().count()
        == 11
    )
    assert warehouse.read(Layer.AUDIT, "source_freshness").isEmpty()


def test_suite_runs_remaining_tests_when_one_raises(warehouse, sound):
    crashing_test = suite.DataTest(
        "crashing", lambda models: models["stg_matches"].select("no_such")
    )
    tests = [
        crashing_test,
        suite.DataTest("every_match", lambda models: models["stg_matches"]),
    ]

    with pytest.raises(Exception, match="no_such"):
        suite.run_tests(warehouse, sound, tests)

    assert warehouse.read(Layer.AUDIT, "every_match").count() == 2


def test_declared_column_tests_match_reference_sql(spark, awkward_dir):
    def build_failure_predicate(test) -> str:
        match test:
            case NotNull():
                return "IS NULL"
            case Unique():
                return f"IN (SELECT {test.column} FROM {test.model} GROUP BY 1 HAVING count(*) > 1)"
            case AcceptedValues():
                return f"NOT IN {test.values}"
            case Satisfies():
                return f"{test.condition} IS NOT TRUE"
        return f"NOT IN (SELECT {test.parent_column} FROM {test.parent})"

    query = " UNION ALL ".join(
        f"""SELECT '{test.name}', count(*), if(count(*) = 0, 'pass', 'error')
            FROM {test.model} WHERE {test.column} {build_failure_predicate(test)}"""
        for test in declared.COLUMN_TESTS
    )
    result_df = queries.declared_column_tests(spark, awkward_dir)

    assert len({test.name for test in declared.COLUMN_TESTS}) == len(
        declared.COLUMN_TESTS
    )
    assert_same_rows(
        result_df.select("test_name", "failing_rows", "status"),
        run_reference_sql(awkward_dir, query),
    )
