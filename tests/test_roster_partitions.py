"""Tests that roster partitions hold a bounded number of matches."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import ball, innings, match, raw, write_tables
from tests.comparing import assert_same_rows
from wicketlake.models import documents
from wicketlake.models.from_raw import match_models
from wicketlake.quality import expectations
from wicketlake.quality.queries import dq_relationships
from wicketlake.storage.scratch import materialize


@pytest.fixture
def league_dir(tmp_path):
    """Write two copies each of 200 matches between the same teams, plus two without rosters.

    One of the matches without rosters has an unknown batter.
    """
    document = match(innings(ball()))
    rows = [raw(f"m{i}", document, load_day) for i in range(200) for load_day in (0, 1)]
    invalid_row = raw("flawed", match(innings(ball(batter="Nobody")), players=None))
    return write_tables(
        tmp_path, raw_matches=[*rows, invalid_row, raw("bare", match(players={}))]
    )


@pytest.mark.parametrize(
    ("model", "lineups", "count"),
    [("stg_rosters", "current_lineups", 202), ("stg_players", "loaded_lineups", 402)],
)
def test_roster_partition_size_is_bounded_despite_team_skew(
    spark, league_dir, monkeypatch, model, lineups, count
):
    expected_df = match_models(spark, league_dir)[model]
    monkeypatch.setattr(documents, "HEADERS_PER_TASK", 10)
    models = match_models(spark, league_dir)

    partition_counts = models[lineups].groupBy(spark_partition_id()).count().collect()

    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == count and max(sizes) <= 20
    assert_same_rows(models[model], expected_df)


def test_only_candidate_orphan_keys_are_counted_per_match(
    spark, league_dir, monkeypatch
):
    materialized = {}

    def materialize_spy(df, purpose):
        materialized[purpose] = materialize(df, purpose)
        return materialized[purpose]

    monkeypatch.setattr(expectations, "materialize", materialize_spy)

    violations_df = dq_relationships(spark, league_dir).drop("value")

    assert materialized["suspects"].count() == 1
    assert_same_rows(
        violations_df, [("fact_player_performance", "player_key", "flawed", 1)]
    )
