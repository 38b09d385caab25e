"""Reports for the home page: KPIs, data coverage and slicer options."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from wicketlake.models.registry import Models
from wicketlake.operators.combine import merge_on_keys, union_by_name
from wicketlake.operators.ranking import leader
from wicketlake.reports import players, teams
from wicketlake.reports.slicers import (
    ALL,
    Slicers,
    matches_in_view,
    matches_with_totals,
)

_COUNTED_MODELS = {
    "matches": "fact_matches",
    "seasons": "dim_season",
    "players": "dim_player",
    "teams": "dim_team",
}
_SLICER_VALUES = {
    "season": ("dim_season", "season"),
    "team": ("dim_team", "team_name"),
    "player": ("dim_player", "player_name"),
    "venue": ("dim_venue", "venue"),
}


def count_entities(models: Models) -> DataFrame:
    """Count the matches, seasons, players and teams in the warehouse."""
    return merge_on_keys(
        models[mart].agg(count("*").alias(name))
        for name, mart in _COUNTED_MODELS.items()
    )


def slicer_options(models: Models) -> DataFrame:
    """Return the available values for each slicer, sorted."""
    return union_by_name(
        models[dimension].select(
            lit(slicer).alias("slicer"), col(column).alias("value")
        )
        for slicer, (dimension, column) in _SLICER_VALUES.items()
    ).orderBy("slicer", "value")


def page_cards(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return the KPI card values for the team and player pages."""
    team_standings = teams.standings(models, slicers).filter(isnotnull("team_name"))
    team_cards = team_standings.agg(
        leader("team_name", "wins").alias("leading_team"),
        F.max("wins").alias("most_wins"),
        F.max("win_percentage").alias("best_win_percentage"),
    )
    player_cards = players.leaderboard(models, slicers).agg(
        leader("player_name", "runs").alias("top_run_scorer"),
        F.max("runs").alias("top_runs"),
        leader("player_name", "wickets").alias("top_wicket_taker"),
        count("*").alias("players_in_view"),
    )
    return merge_on_keys([team_cards, player_cards])


def coverage(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return the season range, date range and latest load time of the selected matches.

    Seasons are ordered by match date, not by label.
    """
    has_date_and_season = isnotnull("match_date") & isnotnull("season")
    sort_key = when(has_date_and_season, struct("match_date", "season"))
    return matches_in_view(models, slicers).agg(
        F.min(sort_key)["season"].alias("earliest_season"),
        F.max(sort_key)["season"].alias("latest_season"),
        F.min(sort_key)["match_date"].alias("first_match_date"),
        F.max(sort_key)["match_date"].alias("last_match_date"),
        F.max("loaded_at").alias("refreshed_at"),
    )


def slicer_totals(models: Models) -> DataFrame:
    """Return totals for each season, team and venue combination with a match. Null means "all".

    This differs from ``cube``: a match has two teams but counts once in the all-teams total, and
    null source values do not form their own group. Each match expands to at most 12 combinations.
    """

    def explode_with_all(*columns: str) -> Column:
        return explode(array_distinct(array(*columns, lit(None))))

    return (
        matches_with_totals(models, ALL)
        .fillna(0, ["total_runs", "total_wickets"])
        .withColumn("season", explode_with_all("season"))
        .withColumn("team_name", explode_with_all("team_1", "team_2"))
        .withColumn("venue", explode_with_all("venue"))
        .groupBy("season", "team_name", "venue")
        .agg(
            count("*").alias("matches"),
            F.sum("total_runs").alias("total_runs"),
            F.sum("total_wickets").alias("total_wickets"),
        )
        .withColumn("runs_per_match", col("total_runs") / col("matches"))
    )
