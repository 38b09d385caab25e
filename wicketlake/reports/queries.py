"""Entry points that run each report against a directory of input tables.

The default slicers match the dashboard's initial selections; pass ``slicers`` to override them.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wicketlake.models.from_raw import (
    ball_models,
    header_models,
    match_models,
    result_models,
    scoring_models,
    total_models,
)
from wicketlake.models.registry import Models
from wicketlake.reports import matches, measures, overview, players, seasons, teams
from wicketlake.reports.slicers import ALL, Slicers, matches_in_view

FEATURED_SEASON = "2022"
FEATURED_TEAM = "Varrowgate Kestrels"
FEATURED_PLAYER = "TQ Halvarreth"
FEATURED_VENUE = "Tessomere Oval"

TEAM = Slicers(team=FEATURED_TEAM)
PLAYER = Slicers(player=FEATURED_PLAYER)
TEAM_WITH_PLAYER = Slicers(team=FEATURED_TEAM, player=FEATURED_PLAYER)
TEAM_AT_VENUE = Slicers(team=FEATURED_TEAM, venue=FEATURED_VENUE)
TEAM_IN_SEASON = Slicers(team=FEATURED_TEAM, season=FEATURED_SEASON)
PLAYER_AT_VENUE = Slicers(player=FEATURED_PLAYER, venue=FEATURED_VENUE)
RECENT_TEAM_WINS = Slicers(
    first_season=2018,
    last_season=2024,
    winner=FEATURED_TEAM,
    toss_decision="field",
    result_type="win",
)


def overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, seasons, players and teams."""
    return overview.count_entities(header_models(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the season, team, player and venue slicers."""
    return overview.slicer_options(header_models(spark, data_dir))


def page_kpis(spark: SparkSession, data_dir: str, slicers: Slicers = ALL) -> DataFrame:
    """Return the leading team and players with their KPIs."""
    return overview.page_cards(_ball_models(spark, data_dir, slicers), slicers)


def data_coverage(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return the season range, date range and latest load time."""
    return overview.coverage(_match_models(spark, data_dir, slicers), slicers)


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match, run and wicket totals for each combination of season, team and venue."""
    return overview.slicer_totals(total_models(spark, data_dir))


def team_standings(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return teams ranked by wins, with matches played and win percentage."""
    return teams.standings(_match_models(spark, data_dir, slicers), slicers)


def team_standings_sliced(
    spark: SparkSession, data_dir: str, slicers: Slicers = TEAM_WITH_PLAYER
) -> DataFrame:
    """Return standings for the matches with the selected player on the selected team's roster."""
    return team_standings(spark, data_dir, slicers)


def top_teams(spark: SparkSession, data_dir: str, slicers: Slicers = ALL) -> DataFrame:
    """Return the top five teams by wins."""
    return teams.top_teams(_match_models(spark, data_dir, slicers), slicers)


def team_wins_by_season(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Count matches and wins by team and season."""
    return teams.wins_by_season(_match_models(spark, data_dir, slicers), slicers)


def head_to_head(
    spark: SparkSession, data_dir: str, slicers: Slicers = TEAM_AT_VENUE
) -> DataFrame:
    """Return a team's record against each opponent."""
    return teams.head_to_head(_match_models(spark, data_dir, slicers), slicers)


def head_to_head_matrix(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return wins and win share for every pair of teams that played each other."""
    return teams.head_to_head_matrix(_match_models(spark, data_dir, slicers), slicers)


def home_away_records(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return results for each pair of home and away teams."""
    return teams.home_away_records(_match_models(spark, data_dir, slicers), slicers)


def team_measures(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return each team's matches, wins, losses, runs per match and latest season."""
    return teams.team_cards(_ball_models(spark, data_dir, slicers), slicers)


def league_tables(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Rank teams within each season by points and net run rate."""
    return teams.league_tables(_ball_models(spark, data_dir, slicers), slicers)


def player_leaderboard(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return each player's batting and bowling totals, with strike rate and economy rate."""
    return players.leaderboard(_ball_models(spark, data_dir, slicers), slicers)


def player_leaderboard_for_team(
    spark: SparkSession, data_dir: str, slicers: Slicers = TEAM
) -> DataFrame:
    """Return the player leaderboard, restricted to appearances for the selected team."""
    return player_leaderboard(spark, data_dir, slicers)


def top_players(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return the top ten run scorers and the top ten wicket takers."""
    return players.top_players(_ball_models(spark, data_dir, slicers), slicers)


def player_measures(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return each player's totals and rates for each team they represented."""
    return players.totals_by_team(_ball_models(spark, data_dir, slicers), slicers)


def player_comparison(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = ALL,
    min_balls_faced: int = players.QUALIFYING_BALLS,
    min_balls_bowled: int = players.QUALIFYING_BALLS,
) -> DataFrame:
    """Return totals, rates and boundaries for players who meet either minimum ball count."""
    models = header_models(spark, data_dir)
    return players.comparison(models, slicers, min_balls_faced, min_balls_bowled)


def batter_bowler_matchups(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return each batter's statistics against each bowler they faced."""
    return players.matchups(header_models(spark, data_dir), slicers)


def player_career_progress(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return running career totals and recent form per player and match."""
    return players.career_progress(_ball_models(spark, data_dir, slicers), slicers)


def match_list(spark: SparkSession, data_dir: str, slicers: Slicers = ALL) -> DataFrame:
    """Return match results, newest first."""
    return matches.results(_match_models(spark, data_dir, slicers), slicers)


def match_list_sliced(
    spark: SparkSession, data_dir: str, slicers: Slicers = RECENT_TEAM_WINS
) -> DataFrame:
    """Return match results filtered by season range, winner, toss decision and result type."""
    return match_list(spark, data_dir, slicers)


def match_kpis(
    spark: SparkSession, data_dir: str, slicers: Slicers = PLAYER
) -> DataFrame:
    """Return the match count, venue count and largest run margin for the selected matches."""
    return matches.cards(_match_models(spark, data_dir, slicers), slicers)


def venue_and_toss_counts(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Count matches for each of the twelve most used venues and for each toss decision."""
    return matches.venue_and_toss_counts(
        _match_models(spark, data_dir, slicers), slicers
    )


def high_scoring_matches(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return the top ten matches by total runs."""
    return matches.highest_scoring(_total_models(spark, data_dir, slicers), slicers)


def toss_share_by_season(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return the count and share of each toss decision per season."""
    return matches.toss_shares(_match_models(spark, data_dir, slicers), slicers)


def margin_histogram(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return histograms of win margins in runs and in wickets."""
    return matches.margin_histogram(_match_models(spark, data_dir, slicers), slicers)


def match_drill_through(
    spark: SparkSession, data_dir: str, slicers: Slicers = TEAM_IN_SEASON
) -> DataFrame:
    """Return every delivery of the selected matches, joined with match details."""
    return matches.drill_through(_ball_models(spark, data_dir, slicers), slicers)


def innings_scorecards(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return runs, wickets, extras, boundaries, run rate and top scorer for each innings."""
    return matches.scorecards(_ball_models(spark, data_dir, slicers), slicers)


def batting_partnerships(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return runs and legal balls for each batting partnership in each innings."""
    return matches.partnerships(_ball_models(spark, data_dir, slicers), slicers)


def over_run_rates(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return runs, wickets, boundaries and run rate by batting team and over number."""
    return matches.over_run_rates(_ball_models(spark, data_dir, slicers), slicers)


def season_trends(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return match, run and wicket totals per season."""
    return seasons.trends(_total_models(spark, data_dir, slicers), slicers)


def season_champions_sliced(
    spark: SparkSession, data_dir: str, slicers: Slicers = PLAYER_AT_VENUE
) -> DataFrame:
    """Return the champion of each season with at least one selected match."""
    return seasons.champions(_match_models(spark, data_dir, slicers), slicers)


def season_performers(
    spark: SparkSession, data_dir: str, slicers: Slicers = TEAM_IN_SEASON
) -> DataFrame:
    """Return runs and wickets per player for the selected team and season."""
    return seasons.performers(_ball_models(spark, data_dir, slicers), slicers)


def season_headlines(
    spark: SparkSession, data_dir: str, slicers: Slicers = TEAM_IN_SEASON
) -> DataFrame:
    """Return the season page's KPI card values: champion, top run scorer and top wicket taker."""
    return seasons.headlines(_ball_models(spark, data_dir, slicers), slicers)


def season_cards(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return each season's match count, scoring measures, leading batter and leading bowler."""
    return seasons.cards(_scoring_models(spark, data_dir, slicers), slicers)


def executive_measures(
    spark: SparkSession, data_dir: str, slicers: Slicers = ALL
) -> DataFrame:
    """Return overall totals and leading players (including ties) for the selected matches."""
    return measures.executive(_scoring_models(spark, data_dir, slicers), slicers)


def match_measures(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = ALL,
    high_score: int = measures.HIGH_SCORE,
) -> DataFrame:
    """Compute average margins, toss advantage, runs per delivery and high-scoring matches by season."""
    return measures.measures_by_season(
        _total_models(spark, data_dir, slicers), slicers, high_score
    )


def report_measures_any_context(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = ALL,
    by: Sequence[str] = ("season", "team_name"),
    high_score: int = measures.HIGH_SCORE,
) -> DataFrame:
    """Compute all report measures for any grouping and any combination of slicers."""
    models = _scoring_models(spark, data_dir, slicers).keeping(
        "fact_matches", "stg_rosters", "int_player_match_performance"
    )
    return measures.compute_measures(models, by, slicers, high_score)


def _ball_models(spark: SparkSession, data_dir: str, slicers: Slicers) -> Models:
    return (
        ball_models(spark, data_dir)
        if slicers == ALL
        else header_models(spark, data_dir)
    )


def _match_models(spark: SparkSession, data_dir: str, slicers: Slicers) -> Models:
    return (result_models if slicers.player is None else match_models)(spark, data_dir)


def _total_models(spark: SparkSession, data_dir: str, slicers: Slicers) -> Models:
    return (
        total_models(spark, data_dir)
        if slicers == ALL
        else header_models(spark, data_dir)
    )


def _scoring_models(spark: SparkSession, data_dir: str, slicers: Slicers) -> Models:
    """Build the scoring models, filtered by every slicer except team and player.

    Those two filter performances through the rosters, so they are not applied to deliveries.
    """
    match_slicers = replace(slicers, team=None, player=None)
    match_filter = (
        None
        if match_slicers == ALL
        else partial(matches_in_view, slicers=match_slicers)
    )
    return scoring_models(spark, data_dir, match_filter)
