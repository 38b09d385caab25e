"""Tests for slicer filtering, report ordering and measures under any filter context."""

import pytest

from tests.builders import ball, innings, match, make_models
from tests.comparing import assert_same_rows
from wicketlake.cli import REPORTS
from wicketlake.models.from_raw import match_models
from wicketlake.models.registry import MARTS
from wicketlake.reports import matches, measures, overview, players, seasons, teams
from wicketlake.reports.slicers import Slicers, matches_in_view

KPI_REPORTS = ("executive", "coverage", "page-cards", "match-cards", "season-headlines")


@pytest.fixture(scope="module")
def league(spark):
    """Ash moves from the Owls to the Foxes. Beech is picked twice but never plays."""
    rosters_after_transfer = {"Foxes": ["Ash", "Beech"], "Hares": ["Hazel"]}
    return make_models(
        spark,
        match(
            innings(ball(4)),
            innings(ball(1, "Birch", "Ash"), team="Foxes"),
            season="2021",
        ),
        match(
            innings(ball(6, bowler="Hazel"), team="Foxes"),
            teams=["Hares", "Foxes"],
            players=rosters_after_transfer,
            venue="Top Field",
            outcome={"result": "no result"},
        ),
        match(
            innings(ball(10, "Hazel", "Oak"), team="Hares"),
            teams=["Owls", "Hares"],
            players={"Owls": ["Oak"], "Hares": ["Hazel"]},
            event={"stage": "Final"},
            toss={"winner": "Hares", "decision": "field"},
            outcome={"winner": "Hares", "by": {"wickets": 2}},
        ),
    ).keeping(*MARTS)


@pytest.fixture(scope="module")
def sample(spark, awkward_dir):
    return match_models(spark, awkward_dir).keeping("stg_match_headers", *MARTS)


@pytest.mark.parametrize(
    ("slicers", "expected"),
    [
        (Slicers(season="2022"), "m1 m2"),
        (Slicers(first_season=2022), "m1 m2"),
        (Slicers(last_season=2021), "m0"),
        (Slicers(team="Foxes"), "m0 m1"),
        (Slicers(team="Foxes", opponent="Hares"), "m1"),
        (Slicers(player="Beech"), "m0 m1"),
        (Slicers(player="Ash", team="Hares"), "m1"),
        (Slicers(venue="Top Field"), "m1"),
        (Slicers(venue="top field"), ""),
        (Slicers(winner="Hares"), "m2"),
        (Slicers(toss_decision="bat", result_type="win"), "m0"),
        (Slicers(team="Owls' OR '1'='1"), ""),
    ],
)
def test_slicers_select_matches(league, slicers, expected):
    selected_matches = matches_in_view(league, slicers).collect()

    assert sorted(row.match_id for row in selected_matches) == expected.split()


def test_team_slicer_limits_player_stats_to_that_team(league):
    leaderboard_df = players.leaderboard(league, Slicers(team="Foxes"))

    assert_same_rows(
        leaderboard_df.select("player_name", "runs"), [("Ash", 6), ("Birch", 1)]
    )


def test_standings_keep_opponents_and_count_undecided_matches(league):
    assert_same_rows(
        teams.standings(league, Slicers(team="Hares")),
        [("Hares", 2, 1, 50.0), ("Foxes", 1, 0, 0.0), ("Owls", 1, 0, 0.0)],
    )


@pytest.mark.parametrize(
    ("slicers", "expected"),
    [
        (Slicers(), ("Select one season", "Ash", "Ash")),
        (Slicers(season="2021"), ("Not available", "Ash", "Ash")),
        (Slicers(season="2022", team="Foxes"), ("Hares", "Ash", "Ash")),
        (
            Slicers(season="2022", player="Beech"),
            ("Hares", "Not available", "Not available"),
        ),
    ],
)
def test_slicers_do_not_change_season_champion(league, slicers, expected):
    assert_same_rows(seasons.headlines(league, slicers), [expected])


def test_all_tied_leaders_are_listed(league):
    assert measures.executive(league).first().highest_run_scorer == "Ash, Hazel"


def test_thresholds_are_configurable(league):
    qualified_df = players.comparison(league, min_balls_faced=2, min_balls_bowled=9)
    high_scoring_df = measures.measures_by_season(league, high_score=6)

    assert_same_rows(qualified_df.select("player_name"), [("Ash",)])
    assert_same_rows(
        high_scoring_df.select("season", "high_scoring_matches"),
        [("2021", 0), ("2022", 2)],
    )


@pytest.mark.parametrize("name", REPORTS)
def test_only_kpi_reports_return_a_row_for_empty_selection(league, name):
    rows = REPORTS[name](
        league, Slicers(season="1900", team="Owls", player="Ash")
    ).collect()

    assert len(rows) == (name in KPI_REPORTS)


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (teams.standings, lambda row: -row.wins),
        (players.leaderboard, lambda row: -row.runs),
        (overview.slicer_options, tuple),
        (
            matches.results,
            lambda row: -row.match_date.toordinal() if row.match_date else 0,
        ),
        (matches.drill_through, lambda row: (row.match_id, *row[6:9])),
    ],
)
def test_reports_are_sorted(sample, report, order):
    sort_keys = [order(row) for row in report(sample).collect()]

    assert sort_keys == sorted(sort_keys)


def test_seasons_sort_numerically_with_nulls_last(spark):
    models = make_models(
        spark, *(match(season=label) for label in (None, "2019/20", "1000", 999))
    )

    season_labels = [row.season for row in seasons.trends(models).collect()]

    assert season_labels == ["999", "1000", "2019/20", None]


def test_ungrouped_measures_equal_executive_measures(sample):
    expected_df = measures.executive(sample)

    assert_same_rows(
        measures.compute_measures(sample).select(expected_df.columns), expected_df
    )


def test_measures_grouped_by_season_equal_season_report(sample):
    slicers = Slicers(toss_decision="field")
    expected_df = measures.measures_by_season(sample, slicers, high_score=300)

    actual_df = measures.compute_measures(sample, ["season"], slicers, high_score=300)

    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_measures_grouped_by_team_equal_team_cards(sample):
    actual_df = (
        measures.compute_measures(sample, ["team_name"])
        .dropna(subset="team_name")
        .fillna(0)
    )
    shared_columns = ("team_name", "team_matches", "team_wins", "runs_per_match")

    assert_same_rows(
        actual_df.select(*shared_columns, "team_win_fraction", "total_runs"),
        teams.team_cards(sample).select(*shared_columns, "win_fraction", "runs"),
    )


def test_player_measures_are_scoped_to_represented_team(league):
    actual_df = measures.compute_measures(
        league, ["player_name", "opponent"], Slicers(team="Foxes")
    )
    columns = (
        "player_name",
        "opponent",
        "total_matches",
        "total_runs",
        "runs_scored",
        "sixes",
    )

    assert_same_rows(
        actual_df.select(*columns, "total_teams", "total_seasons"),
        [
            ("Birch", "Owls", 1, 1, 1, 0, 1, 2),
            ("Beech", "Owls", 1, 1, None, None, 1, 2),
            ("Ash", "Hares", 1, 6, 6, 1, 1, 2),
            ("Beech", "Hares", 1, 6, None, None, 1, 2),
        ],
    )


def test_measures_can_be_grouped_by_all_fields(league):
    actual_df = measures.compute_measures(
        league, measures.FIELDS, Slicers(player="Ash")
    )

    assert_same_rows(
        actual_df.select(
            "match_id", "team_name", "team_wins", "runs_scored", "economy_rate"
        ),
        [("m0", "Owls", 1, 4, 6.0), ("m1", "Foxes", 0, 6, 0.0)],
    )


def test_unknown_grouping_field_raises(league):
    with pytest.raises(ValueError, match="umpire"):
        measures.compute_measures(league, ["umpire"])
