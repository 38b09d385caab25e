"""Tests that prefiltering materialized models does not change data quality results."""

import json

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.builders import ball, day, innings, match, make_models, raw
from tests.comparing import assert_same_rows
from wicketlake.quality import expectations, revisions, suite
from wicketlake.quality.expectations import NotNull, Relationship, Unique, violations
from wicketlake.quality.freshness import Freshness

COLUMN_TESTS = [
    Unique("stg_deliveries", "delivery_id"),
    Unique("stg_matches", "match_id"),
    NotNull("stg_matches", "season"),
    Relationship("stg_deliveries", "batter", "stg_players", "player_name"),
    Relationship("stg_deliveries", "match_id", "stg_matches", "match_id"),
]


@pytest.fixture(scope="module")
def flawed(spark):
    """Build 20 valid matches and one with a null season, a duplicate over and an unknown batter."""
    over = {"over": 0, "deliveries": [ball(batter="Nobody")]}
    matches = [
        match(innings(overs=[over, over]), season=None),
        *[match(innings(ball()))] * 20,
    ]
    return make_models(spark, *matches).keeping(
        "stg_matches", "stg_players", "stg_deliveries"
    )


def test_prefilter_keeps_only_failing_rows_and_preserves_violations(flawed):
    assert (
        expectations._prefilter_candidates(
            flawed, dict(enumerate(COLUMN_TESTS))
        ).count()
        == 5
    )
    assert_same_rows(
        violations(flawed, COLUMN_TESTS, screen=True), violations(flawed, COLUMN_TESTS)
    )
    assert violations(flawed, COLUMN_TESTS[1:2], screen=True).isEmpty()


def guard(name):
    [test] = [
        test for test in suite.refresh_tests(Freshness(day(0))) if test.name == name
    ]
    return test


def test_refresh_aggregates_only_candidate_duplicates(flawed, capsys):
    violations_df = guard("dq_unique").find(flawed, tests=COLUMN_TESTS[:2])

    violations_df.explain()
    assert "LeftSemi" in capsys.readouterr().out
    assert_same_rows(violations_df.select("value", "occurrences"), [("m0-0-0-0", 2)])


def test_only_payloads_with_same_revision_are_compared_as_json(spark, monkeypatch):
    rows = [raw("corrected", match(revision=n, venue="Apart"), n) for n in (1, 2)]
    rows += [
        raw("reprinted", match(), 0),
        raw("reprinted", json.dumps(match(), indent=1), 1),
    ]
    rows += [
        raw("silent", match(revision=None, venue=f"Lane {n}"), n) for n in (0, 1, 1)
    ]
    models = make_models(spark, raw_matches=rows).keeping("stg_match_headers")
    expected_df = revisions.silent_revisions(models)
    original_fn = revisions.payload_version

    def checked_payload_version(column):
        must_skip = col(column).contains("Apart")
        return original_fn(
            when(must_skip, raise_error("parsed")).otherwise(col(column))
        )

    monkeypatch.setattr(revisions, "payload_version", checked_payload_version)
    actual_df = guard("dq_silent_revisions").find(models)

    assert {row.match_id for row in actual_df.collect()} == {"corrected", "silent"}
    assert_same_rows(actual_df, expected_df)
