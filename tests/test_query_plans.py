"""Check the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from wicketlake.cli import JOBS


@pytest.fixture
def executed_plan(spark, sample_dir, configure, capsys):
    """Provide a helper that runs a job and returns its plan, with auto-broadcast off by default."""

    def get_plan(name: str, broadcast_limit: str = "-1", initial: bool = False) -> str:
        configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
        configure("spark.sql.maxMetadataStringLength", "1000")
        result_df = JOBS[name](spark, sample_dir)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[
            2 if initial else 0
        ]

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "team_standings_sliced",
        "team_measures",
        "season_trends",
        "page_kpis",
        "player_measures",
        "dq_participation",
    ],
)
def test_job_branches_share_one_raw_matches_scan(executed_plan, name):
    plan = executed_plan(name)

    assert len(re.findall(r"FileScan.*raw_matches", plan)) == 1
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_match_level_jobs_do_not_shuffle_raw_payload(executed_plan):
    [aggregate] = re.findall(r"partial_min_by.*", executed_plan("team_standings"))

    assert "raw_payload" not in aggregate


@pytest.mark.parametrize("name", ["int_player_match_performance", "innings_scorecards"])
def test_per_match_jobs_shuffle_only_for_deduplication(executed_plan, name):
    assert executed_plan(name).count("Exchange") == 1


def test_filters_on_feed_fields_do_not_reparse_json(executed_plan):
    parse_nodes = re.findall(r".*from_json.*", executed_plan("current_feed_balls"))

    assert len(parse_nodes) == 1


def test_top_n_applies_partial_limit_before_shuffle(executed_plan):
    assert re.search(r"WindowGroupLimit.*10, Partial", executed_plan("top_players"))


@pytest.mark.parametrize("name", ["ledger_reconciliation", "source_freshness"])
def test_audit_jobs_prune_raw_payload(executed_plan, name):
    assert "raw_payload" not in executed_plan(name)


@pytest.mark.parametrize("name", ["season_cards", "executive_measures"])
def test_jobs_with_multiple_aggregations_reuse_parsed_deliveries(executed_plan, name):
    assert "raw_matches" not in executed_plan(name)


@pytest.mark.parametrize("name", ["match_drill_through", "player_leaderboard_for_team"])
def test_selective_filter_is_applied_before_payload_shuffle_or_parse(
    executed_plan, name
):
    lines = executed_plan(name, broadcast_limit="64k").splitlines()
    [scan_idx] = [i for i, line in enumerate(lines) if "raw_matches" in line]
    shuffle_idx = max(i for i in range(scan_idx) if "Exchange hash" in lines[i])

    assert any(
        re.search("BroadcastHashJoin.*LeftSemi", line)
        for line in lines[shuffle_idx:scan_idx]
    )


def test_superseded_payloads_are_dropped_before_sort_or_shuffle(executed_plan):
    lines = executed_plan("batter_bowler_matchups").splitlines()
    [scan_idx] = [i for i, line in enumerate(lines) if "raw_matches" in line]
    sort_idx = max(i for i in range(scan_idx) if " Sort " in lines[i])

    assert sum("BroadcastHashJoin" in line for line in lines[sort_idx:scan_idx]) == 2


@pytest.mark.parametrize(
    "name", ["season_trends", "high_scoring_matches", "team_standings"]
)
def test_results_and_totals_are_deduplicated_without_payloads_or_rosters(
    executed_plan, configure, name
):
    configure("spark.sql.debug.maxToStringFields", "1000")
    plan = executed_plan(name)
    [aggregate] = re.findall(r"partial_min_by.*", plan)

    assert "raw_payload" not in aggregate and "players" not in plan


def test_relationship_checks_use_one_anti_join_per_parent(executed_plan):
    assert executed_plan("dq_relationships", initial=True).count("LeftAnti") == 6


def test_top_venues_are_limited_to_twelve_per_partition(executed_plan):
    assert "TakeOrderedAndProject(limit=12" in executed_plan(
        "venue_and_toss_counts", initial=True
    )
